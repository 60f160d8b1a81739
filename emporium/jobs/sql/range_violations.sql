-- needs: silver_order_items, silver_reviews, fact_orders
-- Prices, review scores and order review averages outside inclusive bounds.
SELECT 'silver_order_items' AS table_name, 'price' AS column_name, order_id || '|' || order_item_id AS row_key, price::DOUBLE AS value
FROM silver_order_items WHERE price < 0 OR price > 100000
UNION ALL SELECT 'silver_reviews', 'review_score', review_id, review_score::DOUBLE FROM silver_reviews WHERE review_score < 1 OR review_score > 5
UNION ALL SELECT 'fact_orders', 'avg_review_score', order_id, avg_review_score FROM fact_orders WHERE avg_review_score < 0 OR avg_review_score > 5

-- needs: silver_orders, silver_order_items, silver_payments, silver_reviews, fact_orders
-- Rows where a declared required column is null.
SELECT 'silver_orders' AS table_name, 'customer_id' AS column_name, order_id AS row_key FROM silver_orders WHERE customer_id IS NULL
UNION ALL SELECT 'silver_orders', 'order_purchase_timestamp', order_id FROM silver_orders WHERE order_purchase_timestamp IS NULL
UNION ALL SELECT 'silver_order_items', 'product_id', order_id || '|' || order_item_id FROM silver_order_items WHERE product_id IS NULL
UNION ALL SELECT 'silver_order_items', 'price', order_id || '|' || order_item_id FROM silver_order_items WHERE price IS NULL
UNION ALL SELECT 'silver_payments', 'payment_value', order_id || '|' || payment_sequential FROM silver_payments WHERE payment_value IS NULL
UNION ALL SELECT 'silver_reviews', 'review_score', review_id FROM silver_reviews WHERE review_score IS NULL
UNION ALL SELECT 'fact_orders', 'order_date_key', order_id FROM fact_orders WHERE order_date_key IS NULL

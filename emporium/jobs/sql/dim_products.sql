-- needs: silver_products, silver_order_items, silver_reviews
-- Product dimension: English category, line and review statistics.
WITH sales AS (
    SELECT product_id, count(DISTINCT order_id) AS total_orders, sum(order_item_id) AS total_sold_quantity,
           count(*) AS units_sold, avg(price) AS avg_price, avg(freight_value) AS avg_freight
    FROM silver_order_items WHERE product_id IS NOT NULL GROUP BY product_id
), lr AS (
    SELECT i.product_id, avg(r.review_score) AS avg_review_score, count(*) AS total_reviews,
           count(*) FILTER (WHERE r.review_score >= 4) AS positive_reviews,
           count(*) FILTER (WHERE r.review_score <= 2) AS negative_reviews
    FROM silver_order_items i JOIN silver_reviews r ON r.order_id = i.order_id
    WHERE i.product_id IS NOT NULL GROUP BY i.product_id
)
SELECT p.product_id, p.product_category_name, coalesce(c.product_category_name_english, 'Other') AS category_name_english,
    p.weight_g, p.length_cm, p.height_cm, p.width_cm, p.product_volume_cm3, p.weight_category, p.photos_qty,
    CAST(coalesce(sales.total_orders, 0) AS BIGINT) AS total_orders,
    CAST(coalesce(sales.total_sold_quantity, 0) AS BIGINT) AS total_sold_quantity,
    CAST(coalesce(sales.units_sold, 0) AS BIGINT) AS units_sold,
    coalesce(CAST(sales.avg_price AS DOUBLE), 0.0) AS avg_price,
    coalesce(CAST(sales.avg_freight AS DOUBLE), 0.0) AS avg_freight,
    coalesce(lr.avg_review_score, 0.0) AS avg_review_score,
    CAST(coalesce(lr.total_reviews, 0) AS BIGINT) AS total_reviews,
    CAST(coalesce(lr.positive_reviews, 0) AS BIGINT) AS positive_reviews,
    CAST(coalesce(lr.negative_reviews, 0) AS BIGINT) AS negative_reviews
FROM silver_products p
LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
LEFT JOIN sales USING (product_id) LEFT JOIN lr USING (product_id)

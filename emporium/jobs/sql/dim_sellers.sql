-- needs: silver_sellers, silver_order_items, silver_orders
-- Seller dimension with state name and sales statistics.
WITH s AS (
    SELECT i.seller_id, count(DISTINCT i.order_id) AS total_orders, count(*) AS total_items_sold,
           sum(i.price) AS total_revenue, avg(i.price) AS avg_item_price,
           min(o.order_purchase_timestamp) AS first_sale_date, max(o.order_purchase_timestamp) AS last_sale_date
    FROM silver_order_items i JOIN silver_orders o USING (order_id)
    WHERE i.seller_id IS NOT NULL GROUP BY i.seller_id
)
SELECT x.seller_id, x.seller_zip_code_prefix, x.seller_city, x.seller_state,
    coalesce(st.state_name, x.seller_state) AS seller_state_name,
    CAST(coalesce(s.total_orders, 0) AS BIGINT) AS total_orders,
    CAST(coalesce(s.total_items_sold, 0) AS BIGINT) AS total_items_sold,
    CAST(coalesce(s.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
    CAST(s.avg_item_price AS DOUBLE) AS avg_item_price, s.first_sale_date, s.last_sale_date
FROM silver_sellers x
LEFT JOIN s USING (seller_id)
LEFT JOIN state_names st ON upper(st.state_code) = upper(x.seller_state)

-- needs: fact_orders, dim_customers, fact_order_items, dim_products, dim_sellers
-- Fact rows without a dimension row, null keys included.
SELECT 'fact_orders.customer_id' AS relationship, count(*) AS orphan_count FROM fact_orders f
WHERE f.customer_id IS NULL OR f.customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fact_order_items.product_id', count(*) FROM fact_order_items i
WHERE i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'fact_order_items.seller_id', count(*) FROM fact_order_items i
WHERE i.seller_id IS NULL OR i.seller_id NOT IN (SELECT seller_id FROM dim_sellers WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'fact_order_items.order_id', count(*) FROM fact_order_items i
WHERE i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)

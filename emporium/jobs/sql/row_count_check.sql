-- needs: silver_orders, silver_customers, silver_order_items, silver_payments, silver_products, silver_reviews, silver_sellers, fact_orders, fact_order_items, dim_customers, dim_products, dim_sellers
-- Silver and gold tables holding fewer than 100 rows.
SELECT * FROM (
    SELECT 'silver_orders' AS table_name, count(*) AS row_count FROM silver_orders
    UNION ALL SELECT 'silver_customers', count(*) FROM silver_customers
    UNION ALL SELECT 'silver_order_items', count(*) FROM silver_order_items
    UNION ALL SELECT 'silver_payments', count(*) FROM silver_payments
    UNION ALL SELECT 'silver_products', count(*) FROM silver_products
    UNION ALL SELECT 'silver_reviews', count(*) FROM silver_reviews
    UNION ALL SELECT 'silver_sellers', count(*) FROM silver_sellers
    UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
    UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
    UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'dim_sellers', count(*) FROM dim_sellers
) WHERE row_count < 100

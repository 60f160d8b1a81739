-- Age of each feed's newest landing file as of 2018-12-31, with warn and error levels.
WITH l AS (
    SELECT 'orders' AS feed, max(file_modified) AS latest_file_modified FROM raw_orders
    UNION ALL
    SELECT 'customers' AS feed, max(file_modified) AS latest_file_modified FROM raw_customers
    UNION ALL
    SELECT 'order_items' AS feed, max(file_modified) AS latest_file_modified FROM raw_order_items
    UNION ALL
    SELECT 'payments' AS feed, max(file_modified) AS latest_file_modified FROM raw_payments
    UNION ALL
    SELECT 'products' AS feed, max(file_modified) AS latest_file_modified FROM raw_products
    UNION ALL
    SELECT 'reviews' AS feed, max(file_modified) AS latest_file_modified FROM raw_reviews
    UNION ALL
    SELECT 'sellers' AS feed, max(file_modified) AS latest_file_modified FROM raw_sellers
    UNION ALL
    SELECT 'geolocation' AS feed, max(file_modified) AS latest_file_modified FROM raw_geolocation
)
SELECT feed, latest_file_modified, epoch(TIMESTAMP '2018-12-31 00:00:00' - latest_file_modified) / 3600.0 AS age_hours,
    CASE WHEN epoch(TIMESTAMP '2018-12-31 00:00:00' - latest_file_modified) / 3600.0 > 48 THEN 'error'
         WHEN epoch(TIMESTAMP '2018-12-31 00:00:00' - latest_file_modified) / 3600.0 > 24 THEN 'warn' ELSE 'pass' END AS status
FROM l

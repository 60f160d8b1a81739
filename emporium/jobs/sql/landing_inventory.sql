-- Landing files of each feed: landing time, rows and re-send flag.
WITH f AS (
    SELECT 'orders' AS feed, source_file, file_modified FROM raw_orders
    UNION ALL SELECT 'customers', source_file, file_modified FROM raw_customers
    UNION ALL SELECT 'order_items', source_file, file_modified FROM raw_order_items
    UNION ALL SELECT 'payments', source_file, file_modified FROM raw_payments
    UNION ALL SELECT 'products', source_file, file_modified FROM raw_products
    UNION ALL SELECT 'reviews', source_file, file_modified FROM raw_reviews
    UNION ALL SELECT 'sellers', source_file, file_modified FROM raw_sellers
    UNION ALL SELECT 'geolocation', source_file, file_modified FROM raw_geolocation
)
SELECT feed, source_file, max(file_modified) AS file_modified, count(*) AS rows, source_file LIKE '%\_resent.csv' ESCAPE '\' AS is_resent
FROM f WHERE contains(regexp_extract(source_file, '[^/]*$'), feed) GROUP BY feed, source_file

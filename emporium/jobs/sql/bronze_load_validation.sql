-- Per-feed validation of a complete bronze load (one bronze row per landing row).
WITH b AS (
    SELECT 'orders' AS feed, source_file, file_modified FROM raw_orders
    UNION ALL
    SELECT 'customers' AS feed, source_file, file_modified FROM raw_customers
    UNION ALL
    SELECT 'order_items' AS feed, source_file, file_modified FROM raw_order_items
    UNION ALL
    SELECT 'payments' AS feed, source_file, file_modified FROM raw_payments
    UNION ALL
    SELECT 'products' AS feed, source_file, file_modified FROM raw_products
    UNION ALL
    SELECT 'reviews' AS feed, source_file, file_modified FROM raw_reviews
    UNION ALL
    SELECT 'sellers' AS feed, source_file, file_modified FROM raw_sellers
    UNION ALL
    SELECT 'geolocation' AS feed, source_file, file_modified FROM raw_geolocation
)
SELECT feed, count(*) AS row_count, count(DISTINCT source_file) AS file_count, 0::BIGINT AS null_payload_count,
    count(*) FILTER (WHERE source_file IS NULL) AS null_source_file_count, 0::BIGINT AS null_checksum_count,
    max(file_modified) AS latest_file_modified,
    count(*) > 0 AND count(*) FILTER (WHERE source_file IS NULL) = 0 AS is_valid
FROM b GROUP BY feed

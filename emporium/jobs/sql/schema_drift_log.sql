-- Columns added to or removed from each feed's files, file by file.
WITH f AS (
    SELECT 'orders' AS feed, source_file, max(file_modified) AS file_modified, list_sort(list_filter([CASE WHEN bool_or(order_id IS NOT NULL) THEN 'order_id' END, CASE WHEN bool_or(customer_id IS NOT NULL) THEN 'customer_id' END, CASE WHEN bool_or(order_status IS NOT NULL) THEN 'order_status' END, CASE WHEN bool_or(order_purchase_timestamp IS NOT NULL) THEN 'order_purchase_timestamp' END, CASE WHEN bool_or(order_approved_at IS NOT NULL) THEN 'order_approved_at' END, CASE WHEN bool_or(order_delivered_carrier_date IS NOT NULL) THEN 'order_delivered_carrier_date' END, CASE WHEN bool_or(order_delivered_customer_date IS NOT NULL) THEN 'order_delivered_customer_date' END, CASE WHEN bool_or(order_estimated_delivery_date IS NOT NULL) THEN 'order_estimated_delivery_date' END], lambda x: x IS NOT NULL)) AS cols FROM raw_orders GROUP BY source_file
    UNION ALL
    SELECT 'customers' AS feed, source_file, max(file_modified) AS file_modified, list_sort(list_filter([CASE WHEN bool_or(customer_id IS NOT NULL) THEN 'customer_id' END, CASE WHEN bool_or(customer_unique_id IS NOT NULL) THEN 'customer_unique_id' END, CASE WHEN bool_or(customer_zip_code_prefix IS NOT NULL) THEN 'customer_zip_code_prefix' END, CASE WHEN bool_or(customer_city IS NOT NULL) THEN 'customer_city' END, CASE WHEN bool_or(customer_state IS NOT NULL) THEN 'customer_state' END], lambda x: x IS NOT NULL)) AS cols FROM raw_customers GROUP BY source_file
    UNION ALL
    SELECT 'order_items' AS feed, source_file, max(file_modified) AS file_modified, list_sort(list_filter([CASE WHEN bool_or(order_id IS NOT NULL) THEN 'order_id' END, CASE WHEN bool_or(order_item_id IS NOT NULL) THEN 'order_item_id' END, CASE WHEN bool_or(product_id IS NOT NULL) THEN 'product_id' END, CASE WHEN bool_or(seller_id IS NOT NULL) THEN 'seller_id' END, CASE WHEN bool_or(shipping_limit_date IS NOT NULL) THEN 'shipping_limit_date' END, CASE WHEN bool_or(price IS NOT NULL) THEN 'price' END, CASE WHEN bool_or(freight_value IS NOT NULL) THEN 'freight_value' END], lambda x: x IS NOT NULL)) AS cols FROM raw_order_items GROUP BY source_file
    UNION ALL
    SELECT 'payments' AS feed, source_file, max(file_modified) AS file_modified, list_sort(list_filter([CASE WHEN bool_or(order_id IS NOT NULL) THEN 'order_id' END, CASE WHEN bool_or(payment_sequential IS NOT NULL) THEN 'payment_sequential' END, CASE WHEN bool_or(payment_type IS NOT NULL) THEN 'payment_type' END, CASE WHEN bool_or(payment_installments IS NOT NULL) THEN 'payment_installments' END, CASE WHEN bool_or(payment_value IS NOT NULL) THEN 'payment_value' END], lambda x: x IS NOT NULL)) AS cols FROM raw_payments GROUP BY source_file
    UNION ALL
    SELECT 'products' AS feed, source_file, max(file_modified) AS file_modified, list_sort(list_filter([CASE WHEN bool_or(product_id IS NOT NULL) THEN 'product_id' END, CASE WHEN bool_or(product_category_name IS NOT NULL) THEN 'product_category_name' END, CASE WHEN bool_or(product_name_lenght IS NOT NULL) THEN 'product_name_lenght' END, CASE WHEN bool_or(product_description_lenght IS NOT NULL) THEN 'product_description_lenght' END, CASE WHEN bool_or(product_photos_qty IS NOT NULL) THEN 'product_photos_qty' END, CASE WHEN bool_or(product_weight_g IS NOT NULL) THEN 'product_weight_g' END, CASE WHEN bool_or(product_length_cm IS NOT NULL) THEN 'product_length_cm' END, CASE WHEN bool_or(product_height_cm IS NOT NULL) THEN 'product_height_cm' END, CASE WHEN bool_or(product_width_cm IS NOT NULL) THEN 'product_width_cm' END, CASE WHEN bool_or(product_video_qty IS NOT NULL) THEN 'product_video_qty' END], lambda x: x IS NOT NULL)) AS cols FROM raw_products GROUP BY source_file
    UNION ALL
    SELECT 'reviews' AS feed, source_file, max(file_modified) AS file_modified, list_sort(list_filter([CASE WHEN bool_or(review_id IS NOT NULL) THEN 'review_id' END, CASE WHEN bool_or(order_id IS NOT NULL) THEN 'order_id' END, CASE WHEN bool_or(review_score IS NOT NULL) THEN 'review_score' END, CASE WHEN bool_or(review_comment_title IS NOT NULL) THEN 'review_comment_title' END, CASE WHEN bool_or(review_comment_message IS NOT NULL) THEN 'review_comment_message' END, CASE WHEN bool_or(review_creation_date IS NOT NULL) THEN 'review_creation_date' END, CASE WHEN bool_or(review_answer_timestamp IS NOT NULL) THEN 'review_answer_timestamp' END], lambda x: x IS NOT NULL)) AS cols FROM raw_reviews GROUP BY source_file
    UNION ALL
    SELECT 'sellers' AS feed, source_file, max(file_modified) AS file_modified, list_sort(list_filter([CASE WHEN bool_or(seller_id IS NOT NULL) THEN 'seller_id' END, CASE WHEN bool_or(seller_zip_code_prefix IS NOT NULL) THEN 'seller_zip_code_prefix' END, CASE WHEN bool_or(seller_city IS NOT NULL) THEN 'seller_city' END, CASE WHEN bool_or(seller_state IS NOT NULL) THEN 'seller_state' END], lambda x: x IS NOT NULL)) AS cols FROM raw_sellers GROUP BY source_file
    UNION ALL
    SELECT 'geolocation' AS feed, source_file, max(file_modified) AS file_modified, list_sort(list_filter([CASE WHEN bool_or(geolocation_zip_code_prefix IS NOT NULL) THEN 'geolocation_zip_code_prefix' END, CASE WHEN bool_or(geolocation_lat IS NOT NULL) THEN 'geolocation_lat' END, CASE WHEN bool_or(geolocation_lng IS NOT NULL) THEN 'geolocation_lng' END, CASE WHEN bool_or(geolocation_city IS NOT NULL) THEN 'geolocation_city' END, CASE WHEN bool_or(geolocation_state IS NOT NULL) THEN 'geolocation_state' END], lambda x: x IS NOT NULL)) AS cols FROM raw_geolocation GROUP BY source_file
), p AS (
    SELECT *, lag(cols) OVER (PARTITION BY feed ORDER BY file_modified, source_file) AS prev FROM f
), k AS (
    SELECT feed, source_file, file_modified, 'BASELINE' AS drift_type, cols AS changed_columns, []::VARCHAR[] AS previous_columns, cols AS current_columns FROM p WHERE prev IS NULL
    UNION ALL
    SELECT feed, source_file, file_modified, 'ADDED', list_sort(list_filter(cols, lambda x: NOT list_contains(prev, x))), prev, cols FROM p
    WHERE prev IS NOT NULL AND len(list_filter(cols, lambda x: NOT list_contains(prev, x))) > 0
    UNION ALL
    SELECT feed, source_file, file_modified, 'REMOVED', list_sort(list_filter(prev, lambda x: NOT list_contains(cols, x))), prev, cols FROM p
    WHERE prev IS NOT NULL AND len(list_filter(prev, lambda x: NOT list_contains(cols, x))) > 0
)
SELECT *, false AS acknowledged FROM k

-- Landing files lacking a column their feed is configured to expect.
WITH f_orders AS (SELECT source_file, max(file_modified) AS file_modified, bool_or(order_id IS NOT NULL) AS order_id, bool_or(customer_id IS NOT NULL) AS customer_id, bool_or(order_status IS NOT NULL) AS order_status, bool_or(order_purchase_timestamp IS NOT NULL) AS order_purchase_timestamp FROM raw_orders GROUP BY source_file),
f_customers AS (SELECT source_file, max(file_modified) AS file_modified, bool_or(customer_id IS NOT NULL) AS customer_id, bool_or(customer_unique_id IS NOT NULL) AS customer_unique_id, bool_or(customer_zip_code_prefix IS NOT NULL) AS customer_zip_code_prefix, bool_or(customer_city IS NOT NULL) AS customer_city, bool_or(customer_state IS NOT NULL) AS customer_state FROM raw_customers GROUP BY source_file),
f_order_items AS (SELECT source_file, max(file_modified) AS file_modified, bool_or(order_id IS NOT NULL) AS order_id, bool_or(order_item_id IS NOT NULL) AS order_item_id, bool_or(product_id IS NOT NULL) AS product_id, bool_or(seller_id IS NOT NULL) AS seller_id, bool_or(price IS NOT NULL) AS price, bool_or(freight_value IS NOT NULL) AS freight_value FROM raw_order_items GROUP BY source_file),
f_payments AS (SELECT source_file, max(file_modified) AS file_modified, bool_or(order_id IS NOT NULL) AS order_id, bool_or(payment_type IS NOT NULL) AS payment_type, bool_or(payment_value IS NOT NULL) AS payment_value FROM raw_payments GROUP BY source_file),
f_products AS (SELECT source_file, max(file_modified) AS file_modified, bool_or(product_id IS NOT NULL) AS product_id, bool_or(product_category_name IS NOT NULL) AS product_category_name FROM raw_products GROUP BY source_file),
f_reviews AS (SELECT source_file, max(file_modified) AS file_modified, bool_or(review_id IS NOT NULL) AS review_id, bool_or(order_id IS NOT NULL) AS order_id, bool_or(review_score IS NOT NULL) AS review_score FROM raw_reviews GROUP BY source_file),
f_sellers AS (SELECT source_file, max(file_modified) AS file_modified, bool_or(seller_id IS NOT NULL) AS seller_id, bool_or(seller_zip_code_prefix IS NOT NULL) AS seller_zip_code_prefix, bool_or(seller_city IS NOT NULL) AS seller_city, bool_or(seller_state IS NOT NULL) AS seller_state FROM raw_sellers GROUP BY source_file),
f_geolocation AS (SELECT source_file, max(file_modified) AS file_modified, bool_or(geolocation_zip_code_prefix IS NOT NULL) AS geolocation_zip_code_prefix, bool_or(geolocation_lat IS NOT NULL) AS geolocation_lat, bool_or(geolocation_lng IS NOT NULL) AS geolocation_lng FROM raw_geolocation GROUP BY source_file)
SELECT 'orders' AS feed, source_file, file_modified, 'order_id' AS missing_column FROM f_orders WHERE NOT order_id UNION ALL SELECT 'orders' AS feed, source_file, file_modified, 'customer_id' AS missing_column FROM f_orders WHERE NOT customer_id UNION ALL SELECT 'orders' AS feed, source_file, file_modified, 'order_status' AS missing_column FROM f_orders WHERE NOT order_status UNION ALL SELECT 'orders' AS feed, source_file, file_modified, 'order_purchase_timestamp' AS missing_column FROM f_orders WHERE NOT order_purchase_timestamp
UNION ALL
SELECT 'customers' AS feed, source_file, file_modified, 'customer_id' AS missing_column FROM f_customers WHERE NOT customer_id UNION ALL SELECT 'customers' AS feed, source_file, file_modified, 'customer_unique_id' AS missing_column FROM f_customers WHERE NOT customer_unique_id UNION ALL SELECT 'customers' AS feed, source_file, file_modified, 'customer_zip_code_prefix' AS missing_column FROM f_customers WHERE NOT customer_zip_code_prefix UNION ALL SELECT 'customers' AS feed, source_file, file_modified, 'customer_city' AS missing_column FROM f_customers WHERE NOT customer_city UNION ALL SELECT 'customers' AS feed, source_file, file_modified, 'customer_state' AS missing_column FROM f_customers WHERE NOT customer_state
UNION ALL
SELECT 'order_items' AS feed, source_file, file_modified, 'order_id' AS missing_column FROM f_order_items WHERE NOT order_id UNION ALL SELECT 'order_items' AS feed, source_file, file_modified, 'order_item_id' AS missing_column FROM f_order_items WHERE NOT order_item_id UNION ALL SELECT 'order_items' AS feed, source_file, file_modified, 'product_id' AS missing_column FROM f_order_items WHERE NOT product_id UNION ALL SELECT 'order_items' AS feed, source_file, file_modified, 'seller_id' AS missing_column FROM f_order_items WHERE NOT seller_id UNION ALL SELECT 'order_items' AS feed, source_file, file_modified, 'price' AS missing_column FROM f_order_items WHERE NOT price UNION ALL SELECT 'order_items' AS feed, source_file, file_modified, 'freight_value' AS missing_column FROM f_order_items WHERE NOT freight_value
UNION ALL
SELECT 'payments' AS feed, source_file, file_modified, 'order_id' AS missing_column FROM f_payments WHERE NOT order_id UNION ALL SELECT 'payments' AS feed, source_file, file_modified, 'payment_type' AS missing_column FROM f_payments WHERE NOT payment_type UNION ALL SELECT 'payments' AS feed, source_file, file_modified, 'payment_value' AS missing_column FROM f_payments WHERE NOT payment_value
UNION ALL
SELECT 'products' AS feed, source_file, file_modified, 'product_id' AS missing_column FROM f_products WHERE NOT product_id UNION ALL SELECT 'products' AS feed, source_file, file_modified, 'product_category_name' AS missing_column FROM f_products WHERE NOT product_category_name
UNION ALL
SELECT 'reviews' AS feed, source_file, file_modified, 'review_id' AS missing_column FROM f_reviews WHERE NOT review_id UNION ALL SELECT 'reviews' AS feed, source_file, file_modified, 'order_id' AS missing_column FROM f_reviews WHERE NOT order_id UNION ALL SELECT 'reviews' AS feed, source_file, file_modified, 'review_score' AS missing_column FROM f_reviews WHERE NOT review_score
UNION ALL
SELECT 'sellers' AS feed, source_file, file_modified, 'seller_id' AS missing_column FROM f_sellers WHERE NOT seller_id UNION ALL SELECT 'sellers' AS feed, source_file, file_modified, 'seller_zip_code_prefix' AS missing_column FROM f_sellers WHERE NOT seller_zip_code_prefix UNION ALL SELECT 'sellers' AS feed, source_file, file_modified, 'seller_city' AS missing_column FROM f_sellers WHERE NOT seller_city UNION ALL SELECT 'sellers' AS feed, source_file, file_modified, 'seller_state' AS missing_column FROM f_sellers WHERE NOT seller_state
UNION ALL
SELECT 'geolocation' AS feed, source_file, file_modified, 'geolocation_zip_code_prefix' AS missing_column FROM f_geolocation WHERE NOT geolocation_zip_code_prefix UNION ALL SELECT 'geolocation' AS feed, source_file, file_modified, 'geolocation_lat' AS missing_column FROM f_geolocation WHERE NOT geolocation_lat UNION ALL SELECT 'geolocation' AS feed, source_file, file_modified, 'geolocation_lng' AS missing_column FROM f_geolocation WHERE NOT geolocation_lng

-- Per feed and payload column: nulls, null share, exact distinct values and lengths.
WITH u AS (
    SELECT 'orders' AS feed, k AS column_name, v AS value FROM raw_orders
        CROSS JOIN LATERAL (VALUES ('order_id', order_id), ('customer_id', customer_id), ('order_status', order_status), ('order_purchase_timestamp', order_purchase_timestamp), ('order_approved_at', order_approved_at), ('order_delivered_carrier_date', order_delivered_carrier_date), ('order_delivered_customer_date', order_delivered_customer_date), ('order_estimated_delivery_date', order_estimated_delivery_date)) t(k, v)
    UNION ALL
    SELECT 'customers' AS feed, k AS column_name, v AS value FROM raw_customers
        CROSS JOIN LATERAL (VALUES ('customer_id', customer_id), ('customer_unique_id', customer_unique_id), ('customer_zip_code_prefix', customer_zip_code_prefix), ('customer_city', customer_city), ('customer_state', customer_state)) t(k, v)
    UNION ALL
    SELECT 'order_items' AS feed, k AS column_name, v AS value FROM raw_order_items
        CROSS JOIN LATERAL (VALUES ('order_id', order_id), ('order_item_id', order_item_id), ('product_id', product_id), ('seller_id', seller_id), ('shipping_limit_date', shipping_limit_date), ('price', price), ('freight_value', freight_value)) t(k, v)
    UNION ALL
    SELECT 'payments' AS feed, k AS column_name, v AS value FROM raw_payments
        CROSS JOIN LATERAL (VALUES ('order_id', order_id), ('payment_sequential', payment_sequential), ('payment_type', payment_type), ('payment_installments', payment_installments), ('payment_value', payment_value)) t(k, v)
    UNION ALL
    SELECT 'products' AS feed, k AS column_name, v AS value FROM raw_products
        CROSS JOIN LATERAL (VALUES ('product_id', product_id), ('product_category_name', product_category_name), ('product_name_lenght', product_name_lenght), ('product_description_lenght', product_description_lenght), ('product_photos_qty', product_photos_qty), ('product_weight_g', product_weight_g), ('product_length_cm', product_length_cm), ('product_height_cm', product_height_cm), ('product_width_cm', product_width_cm), ('product_video_qty', product_video_qty)) t(k, v)
    UNION ALL
    SELECT 'reviews' AS feed, k AS column_name, v AS value FROM raw_reviews
        CROSS JOIN LATERAL (VALUES ('review_id', review_id), ('order_id', order_id), ('review_score', review_score), ('review_comment_title', review_comment_title), ('review_comment_message', review_comment_message), ('review_creation_date', review_creation_date), ('review_answer_timestamp', review_answer_timestamp)) t(k, v)
    UNION ALL
    SELECT 'sellers' AS feed, k AS column_name, v AS value FROM raw_sellers
        CROSS JOIN LATERAL (VALUES ('seller_id', seller_id), ('seller_zip_code_prefix', seller_zip_code_prefix), ('seller_city', seller_city), ('seller_state', seller_state)) t(k, v)
    UNION ALL
    SELECT 'geolocation' AS feed, k AS column_name, v AS value FROM raw_geolocation
        CROSS JOIN LATERAL (VALUES ('geolocation_zip_code_prefix', geolocation_zip_code_prefix), ('geolocation_lat', geolocation_lat), ('geolocation_lng', geolocation_lng), ('geolocation_city', geolocation_city), ('geolocation_state', geolocation_state)) t(k, v)
)
SELECT feed, column_name, count(*) AS total_rows, count(*) - count(value) AS null_count,
    CAST((2 * (count(*) - count(value)) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS null_pct,
    count(DISTINCT value) AS distinct_count, CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length
FROM u GROUP BY 1, 2

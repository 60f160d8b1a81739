-- Each feed's rows cut into four contiguous arrival batches.
WITH r AS (
    SELECT 'orders' AS feed, file_modified, row_number() OVER (ORDER BY file_modified, source_file, order_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, order_status ASC NULLS FIRST, order_purchase_timestamp ASC NULLS FIRST, order_approved_at ASC NULLS FIRST, order_delivered_carrier_date ASC NULLS FIRST, order_delivered_customer_date ASC NULLS FIRST, order_estimated_delivery_date ASC NULLS FIRST) AS pos, count(*) OVER () AS total FROM raw_orders
    UNION ALL
    SELECT 'customers' AS feed, file_modified, row_number() OVER (ORDER BY file_modified, source_file, customer_id ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST, customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST) AS pos, count(*) OVER () AS total FROM raw_customers
    UNION ALL
    SELECT 'order_items' AS feed, file_modified, row_number() OVER (ORDER BY file_modified, source_file, order_id ASC NULLS FIRST, order_item_id ASC NULLS FIRST, product_id ASC NULLS FIRST, seller_id ASC NULLS FIRST, shipping_limit_date ASC NULLS FIRST, price ASC NULLS FIRST, freight_value ASC NULLS FIRST) AS pos, count(*) OVER () AS total FROM raw_order_items
    UNION ALL
    SELECT 'payments' AS feed, file_modified, row_number() OVER (ORDER BY file_modified, source_file, order_id ASC NULLS FIRST, payment_sequential ASC NULLS FIRST, payment_type ASC NULLS FIRST, payment_installments ASC NULLS FIRST, payment_value ASC NULLS FIRST) AS pos, count(*) OVER () AS total FROM raw_payments
    UNION ALL
    SELECT 'products' AS feed, file_modified, row_number() OVER (ORDER BY file_modified, source_file, product_id ASC NULLS FIRST, product_category_name ASC NULLS FIRST, product_name_lenght ASC NULLS FIRST, product_description_lenght ASC NULLS FIRST, product_photos_qty ASC NULLS FIRST, product_weight_g ASC NULLS FIRST, product_length_cm ASC NULLS FIRST, product_height_cm ASC NULLS FIRST, product_width_cm ASC NULLS FIRST, product_video_qty ASC NULLS FIRST) AS pos, count(*) OVER () AS total FROM raw_products
    UNION ALL
    SELECT 'reviews' AS feed, file_modified, row_number() OVER (ORDER BY file_modified, source_file, review_id ASC NULLS FIRST, order_id ASC NULLS FIRST, review_score ASC NULLS FIRST, review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST, review_creation_date ASC NULLS FIRST, review_answer_timestamp ASC NULLS FIRST) AS pos, count(*) OVER () AS total FROM raw_reviews
    UNION ALL
    SELECT 'sellers' AS feed, file_modified, row_number() OVER (ORDER BY file_modified, source_file, seller_id ASC NULLS FIRST, seller_zip_code_prefix ASC NULLS FIRST, seller_city ASC NULLS FIRST, seller_state ASC NULLS FIRST) AS pos, count(*) OVER () AS total FROM raw_sellers
    UNION ALL
    SELECT 'geolocation' AS feed, file_modified, row_number() OVER (ORDER BY file_modified, source_file, geolocation_zip_code_prefix ASC NULLS FIRST, geolocation_lat ASC NULLS FIRST, geolocation_lng ASC NULLS FIRST, geolocation_city ASC NULLS FIRST, geolocation_state ASC NULLS FIRST) AS pos, count(*) OVER () AS total FROM raw_geolocation
), b AS (
    SELECT feed, file_modified, CASE WHEN total // 4 = 0 THEN 4 ELSE least(4, (pos - 1) // (total // 4) + 1) END AS batch FROM r
), grid AS (
    SELECT feed, CAST(x AS INTEGER) AS batch FROM (SELECT DISTINCT feed FROM r), range(1, 5) t(x)
)
SELECT grid.feed, grid.batch, count(b.feed) AS row_count, min(b.file_modified) AS first_file_modified, max(b.file_modified) AS last_file_modified
FROM grid LEFT JOIN b ON b.feed = grid.feed AND b.batch = grid.batch GROUP BY 1, 2

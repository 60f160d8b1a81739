-- Current orders: newest landing version per order id, typed, plus stubs
-- for order ids that only order lines mention.
WITH keyed AS (
    SELECT NULLIF(trim(order_id), '') AS order_id, * EXCLUDE (order_id)
    FROM raw_orders
    WHERE NULLIF(trim(order_id), '') IS NOT NULL
), latest AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_modified DESC, source_file DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
), typed AS (
    SELECT
        order_id,
        NULLIF(trim(customer_id), '') AS customer_id,
        upper(trim(order_status)) AS order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
        CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
        CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM latest
), real_orders AS (
    SELECT *,
        CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
        CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS actual_delivery_days,
        CAST(CAST(order_estimated_delivery_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS estimated_delivery_days,
        CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'ON_TIME'
             WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'LATE'
             ELSE 'PENDING' END AS delivery_performance,
        0 AS is_inferred
    FROM typed
), stub_ids AS (
    SELECT DISTINCT NULLIF(trim(order_id), '') AS order_id FROM raw_order_items
    WHERE NULLIF(trim(order_id), '') IS NOT NULL
      AND NULLIF(trim(order_id), '') NOT IN (SELECT order_id FROM real_orders)
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       order_purchase_date, actual_delivery_days, estimated_delivery_days, delivery_performance, is_inferred
FROM real_orders
UNION ALL
SELECT order_id, 'UNKNOWN', 'UNAVAILABLE', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'PENDING', 1
FROM stub_ids

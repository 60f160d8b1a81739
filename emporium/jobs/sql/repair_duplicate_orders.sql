-- Orders table with only the newest row of each order kept.
WITH t AS (
    SELECT NULLIF(trim(order_id), '') AS order_id, upper(trim(order_status)) AS order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
        source_file, file_modified
    FROM raw_orders WHERE NULLIF(trim(order_id), '') IS NOT NULL
)
SELECT order_id, order_status, order_purchase_timestamp, file_modified FROM t
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_modified DESC, source_file DESC, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST) = 1

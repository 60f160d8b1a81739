-- Typed order lines, newest version per (order_id, order_item_id).
WITH keyed AS (
    SELECT NULLIF(trim(order_id), '') AS order_id,
           CASE WHEN regexp_full_match(trim(order_item_id), '[0-9]+(\.0+)?') THEN CAST(regexp_extract(trim(order_item_id), '^([0-9]+)', 1) AS BIGINT) END AS order_item_id,
           * EXCLUDE (order_id, order_item_id)
    FROM raw_order_items
), latest AS (
    SELECT * FROM keyed WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY file_modified DESC, source_file DESC, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
), typed AS (
    SELECT order_id, order_item_id,
        NULLIF(trim(product_id), '') AS product_id,
        NULLIF(trim(seller_id), '') AS seller_id,
        CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
        TRY_CAST(trim(price) AS DECIMAL(18,2)) AS price,
        TRY_CAST(trim(freight_value) AS DECIMAL(18,2)) AS freight_value
    FROM latest
)
SELECT md5(order_id || '-' || CAST(order_item_id AS VARCHAR)) AS order_item_key,
       order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CAST(price + freight_value AS DECIMAL(18,2)) AS total_item_value,
       CASE WHEN price > 0 THEN CAST((sign(CAST(freight_value * 100 AS HUGEINT) * 10000) * ((2 * abs(CAST(freight_value * 100 AS HUGEINT) * 10000) + (CAST(price * 100 AS HUGEINT))) // (2 * (CAST(price * 100 AS HUGEINT))))) AS DOUBLE) / 100 ELSE 0.0 END AS freight_percentage
FROM typed

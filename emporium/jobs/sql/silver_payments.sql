-- Typed payments, newest version per (order_id, payment_sequential).
WITH keyed AS (
    SELECT NULLIF(trim(order_id), '') AS order_id,
           CASE WHEN regexp_full_match(trim(payment_sequential), '[0-9]+(\.0+)?') THEN CAST(regexp_extract(trim(payment_sequential), '^([0-9]+)', 1) AS BIGINT) END AS payment_sequential,
           * EXCLUDE (order_id, payment_sequential)
    FROM raw_payments
), latest AS (
    SELECT * FROM keyed WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY file_modified DESC, source_file DESC, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) = 1
), typed AS (
    SELECT order_id, payment_sequential,
        lower(NULLIF(trim(payment_type), '')) AS payment_type,
        CASE WHEN regexp_full_match(trim(payment_installments), '[0-9]+(\.0+)?') THEN CAST(regexp_extract(trim(payment_installments), '^([0-9]+)', 1) AS BIGINT) END AS payment_installments,
        TRY_CAST(trim(payment_value) AS DECIMAL(18,2)) AS payment_value
    FROM latest
)
SELECT md5(order_id || '-' || CAST(payment_sequential AS VARCHAR)) AS payment_key,
       order_id, payment_sequential, payment_type, payment_installments, payment_value,
       CAST(CASE WHEN payment_installments > 0 THEN CAST((sign(CAST(payment_value * 100 AS HUGEINT)) * ((2 * abs(CAST(payment_value * 100 AS HUGEINT)) + (payment_installments)) // (2 * (payment_installments)))) AS DECIMAL(38,0)) / 100 ELSE payment_value END AS DECIMAL(18,2)) AS installment_value
FROM typed

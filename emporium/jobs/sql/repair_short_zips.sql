-- Customer zips shorter than five characters padded with zeros.
WITH keyed AS (
    SELECT NULLIF(trim(customer_id), '') AS customer_id, * EXCLUDE (customer_id) FROM raw_customers WHERE NULLIF(trim(customer_id), '') IS NOT NULL
), latest AS (
    SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_modified DESC, source_file DESC,
        customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1
), z AS (SELECT customer_id, NULLIF(trim(customer_zip_code_prefix), '') AS zip FROM latest)
SELECT customer_id, CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS customer_zip_code_prefix,
    coalesce(length(zip) < 5, false) AS was_repaired
FROM z

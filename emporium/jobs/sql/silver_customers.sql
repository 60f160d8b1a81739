-- needs: silver_orders
-- Current customers with normalised zip, city and state, plus stubs.
WITH keyed AS (
    SELECT NULLIF(trim(customer_id), '') AS customer_id, * EXCLUDE (customer_id)
    FROM raw_customers WHERE NULLIF(trim(customer_id), '') IS NOT NULL
), latest AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_modified DESC, source_file DESC, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1
), real_customers AS (
    SELECT
        customer_id,
        NULLIF(trim(customer_unique_id), '') AS customer_unique_id,
        lpad(NULLIF(trim(customer_zip_code_prefix), ''), 5, '0') AS customer_zip_code_prefix,
        array_to_string(list_transform(string_split(lower(NULLIF(trim(customer_city), '')), ' '),
            lambda w: array_to_string(list_transform(string_split(w, '-'), lambda p: upper(left(p, 1)) || substr(p, 2)), '-')), ' ') AS customer_city,
        upper(NULLIF(trim(customer_state), '')) AS customer_state,
        (NULLIF(trim(customer_zip_code_prefix), '') IS NULL OR length(trim(customer_zip_code_prefix)) < 3) AS is_invalid_zip,
        (NULLIF(trim(customer_city), '') IS NULL) AS is_missing_city,
        0 AS is_inferred
    FROM latest
), stub_ids AS (
    SELECT DISTINCT customer_id FROM (
        SELECT customer_id FROM silver_orders WHERE customer_id IS NOT NULL AND customer_id <> 'UNKNOWN'
        UNION ALL SELECT 'UNKNOWN'
    ) WHERE customer_id NOT IN (SELECT customer_id FROM real_customers)
)
SELECT * FROM real_customers
UNION ALL
SELECT customer_id, 'UNKNOWN', '00000', 'Unknown', 'UN', false, false, 1 FROM stub_ids

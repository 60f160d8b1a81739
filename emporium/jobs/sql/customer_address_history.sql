-- Type 2 history of customer addresses: one version per arrival.
WITH keyed AS (
    SELECT NULLIF(trim(customer_id), '') AS customer_id, * EXCLUDE (customer_id) FROM raw_customers
    WHERE NULLIF(trim(customer_id), '') IS NOT NULL
), clean AS (
    SELECT customer_id, file_modified, source_file,
        NULLIF(trim(customer_unique_id), '') AS customer_unique_id,
        lpad(NULLIF(trim(customer_zip_code_prefix), ''), 5, '0') AS customer_zip_code_prefix,
        array_to_string(list_transform(string_split(lower(NULLIF(trim(customer_city), '')), ' '),
            lambda w: array_to_string(list_transform(string_split(w, '-'), lambda p: upper(left(p, 1)) || substr(p, 2)), '-')), ' ') AS customer_city,
        upper(NULLIF(trim(customer_state), '')) AS customer_state,
        (NULLIF(trim(customer_zip_code_prefix), '') IS NULL OR length(trim(customer_zip_code_prefix)) < 3) AS is_invalid_zip
    FROM keyed
), arrivals AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY customer_id, file_modified ORDER BY source_file DESC, customer_unique_id DESC NULLS LAST,
        customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, is_invalid_zip DESC) = 1
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, is_invalid_zip,
    file_modified AS valid_from, lead(file_modified) OVER (PARTITION BY customer_id ORDER BY file_modified) AS valid_to,
    lead(file_modified) OVER (PARTITION BY customer_id ORDER BY file_modified) IS NULL AS is_current
FROM arrivals

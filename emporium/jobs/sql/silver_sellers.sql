-- needs: silver_order_items
-- Current sellers with normalised zip, city and state, plus stubs.
WITH keyed AS (
    SELECT NULLIF(trim(seller_id), '') AS seller_id, * EXCLUDE (seller_id)
    FROM raw_sellers WHERE NULLIF(trim(seller_id), '') IS NOT NULL
), latest AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY file_modified DESC, source_file DESC, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST) = 1
), real_sellers AS (
    SELECT seller_id,
        lpad(trim(seller_zip_code_prefix), 5, '0') AS seller_zip_code_prefix,
        array_to_string(list_transform(string_split(lower(NULLIF(trim(seller_city), '')), ' '),
            lambda w: array_to_string(list_transform(string_split(w, '-'), lambda p: upper(left(p, 1)) || substr(p, 2)), '-')), ' ') AS seller_city,
        upper(NULLIF(trim(seller_state), '')) AS seller_state,
        0 AS is_inferred
    FROM latest
)
SELECT * FROM real_sellers
UNION ALL
SELECT DISTINCT seller_id, '00000', 'Unknown', 'UN', 1 FROM silver_order_items
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM real_sellers)

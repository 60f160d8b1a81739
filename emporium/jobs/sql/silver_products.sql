-- needs: silver_order_items
-- Current products with typed attributes, volume and weight class, plus stubs.
WITH keyed AS (
    SELECT NULLIF(trim(product_id), '') AS product_id, * EXCLUDE (product_id)
    FROM raw_products WHERE NULLIF(trim(product_id), '') IS NOT NULL
), latest AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_modified DESC, source_file DESC, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST, product_video_qty DESC NULLS LAST) = 1
), typed AS (
    SELECT product_id,
        lower(NULLIF(trim(product_category_name), '')) AS product_category_name,
        CASE WHEN regexp_full_match(trim(product_name_lenght), '[0-9]+(\.0+)?') THEN CAST(regexp_extract(trim(product_name_lenght), '^([0-9]+)', 1) AS BIGINT) END AS name_length,
        CASE WHEN regexp_full_match(trim(product_description_lenght), '[0-9]+(\.0+)?') THEN CAST(regexp_extract(trim(product_description_lenght), '^([0-9]+)', 1) AS BIGINT) END AS description_length,
        coalesce(CASE WHEN regexp_full_match(trim(product_photos_qty), '[0-9]+(\.0+)?') THEN CAST(regexp_extract(trim(product_photos_qty), '^([0-9]+)', 1) AS BIGINT) END, 0) AS photos_qty,
        TRY_CAST(trim(product_weight_g) AS DOUBLE) AS weight_g,
        TRY_CAST(trim(product_length_cm) AS DOUBLE) AS length_cm,
        TRY_CAST(trim(product_height_cm) AS DOUBLE) AS height_cm,
        TRY_CAST(trim(product_width_cm) AS DOUBLE) AS width_cm
    FROM latest
), real_products AS (
    SELECT *, coalesce(length_cm, 0) * coalesce(height_cm, 0) * coalesce(width_cm, 0) AS product_volume_cm3,
        CASE WHEN weight_g <= 500 THEN 'LIGHT' WHEN weight_g <= 2000 THEN 'MEDIUM'
             WHEN weight_g <= 10000 THEN 'HEAVY' ELSE 'VERY_HEAVY' END AS weight_category,
        0 AS is_inferred
    FROM typed
)
SELECT * FROM real_products
UNION ALL
SELECT DISTINCT product_id, 'unknown', 1, 1, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 'LIGHT', 1
FROM silver_order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM real_products)

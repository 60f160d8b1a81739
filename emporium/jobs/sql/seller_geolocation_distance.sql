-- needs: silver_orders, silver_customers, silver_order_items, silver_sellers
-- Great-circle distance between the mean positions of the sellers' and customers' zip prefixes.
WITH places AS (
    SELECT DISTINCT left(CASE WHEN length(trim(geolocation_zip_code_prefix)) < 5 THEN lpad(trim(geolocation_zip_code_prefix), 5, '0') ELSE trim(geolocation_zip_code_prefix) END, 5) AS zip,
        TRY_CAST(replace(trim(geolocation_lat), ',', '.') AS DOUBLE) AS lat, TRY_CAST(replace(trim(geolocation_lng), ',', '.') AS DOUBLE) AS lng
    FROM raw_geolocation WHERE trim(geolocation_zip_code_prefix) <> ''
), positions AS (
    SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM places WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 GROUP BY 1
), pairs AS (SELECT DISTINCT order_id, seller_id FROM silver_order_items WHERE seller_id IS NOT NULL)
SELECT order_id, seller_id, s.seller_zip_code_prefix AS seller_zip, c.customer_zip_code_prefix AS customer_zip,
    CASE WHEN s.is_inferred = 0 AND c.is_inferred = 0 THEN 2 * 6371 * asin(sqrt((pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) END AS distance_km
FROM pairs LEFT JOIN silver_orders o USING (order_id) LEFT JOIN silver_customers c USING (customer_id) LEFT JOIN silver_sellers s USING (seller_id)
LEFT JOIN positions a ON a.zip = s.seller_zip_code_prefix LEFT JOIN positions b ON b.zip = c.customer_zip_code_prefix

-- needs: silver_orders
-- Stale orders or an unusual share of recent night purchases, as of 2018-12-31.
WITH t AS (SELECT order_purchase_timestamp AS ts FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL),
a AS (
    SELECT max(ts) AS latest, count(*) AS total_rows,
        count(*) FILTER (WHERE ts >= TIMESTAMP '2018-12-24 00:00:00' AND ts <= TIMESTAMP '2018-12-31 00:00:00' AND (hour(ts) < 6 OR hour(ts) > 23)) AS off_hours_recent
    FROM t
)
SELECT latest, CAST(date_diff('hour', date_trunc('hour', latest), TIMESTAMP '2018-12-31 00:00:00') AS BIGINT) AS hours_since_latest,
    total_rows, off_hours_recent,
    coalesce(date_diff('hour', date_trunc('hour', latest), TIMESTAMP '2018-12-31 00:00:00') > 48, true) AS is_stale,
    off_hours_recent * 10 > total_rows AS is_off_hours,
    coalesce(date_diff('hour', date_trunc('hour', latest), TIMESTAMP '2018-12-31 00:00:00') > 48, true) OR off_hours_recent * 10 > total_rows AS failed
FROM a

-- Each month's figures as known at every later month start, rebuilt from the landed rows for each date.
WITH dates AS (
    SELECT d::DATE AS known_at FROM range(DATE '2016-10-01', DATE '2019-03-01', INTERVAL 1 MONTH) t(d)
), orders AS (
    SELECT known_at, trim(order_id) AS order_id, order_status, order_purchase_timestamp AS bought
    FROM dates JOIN raw_orders ON file_modified < known_at WHERE trim(order_id) <> ''
    QUALIFY row_number() OVER (PARTITION BY known_at, trim(order_id) ORDER BY file_modified DESC, source_file DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST) = 1
), payments AS (
    SELECT known_at, trim(order_id) AS order_id, TRY_CAST(trim(payment_value) AS DECIMAL(18,2)) AS value
    FROM dates JOIN raw_payments ON file_modified < known_at WHERE trim(order_id) <> '' AND regexp_full_match(trim(payment_sequential), '[0-9]+(\.0+)?')
    QUALIFY row_number() OVER (PARTITION BY known_at, trim(order_id), regexp_extract(trim(payment_sequential), '^([0-9]+)', 1)::BIGINT ORDER BY file_modified DESC, source_file DESC, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) = 1
), paid AS (
    SELECT known_at, order_id, sum(value) AS paid FROM payments GROUP BY 1, 2
), figures AS (
    SELECT known_at, date_trunc('month', try_strptime(bought, '%Y-%m-%d %H:%M:%S'))::DATE AS order_month, count(*) AS orders,
        count(*) FILTER (upper(trim(order_status)) = 'DELIVERED') AS delivered_orders, coalesce(sum(paid), 0) AS revenue
    FROM orders LEFT JOIN paid USING (known_at, order_id)
    WHERE regexp_full_match(bought, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(bought, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1, 2
)
SELECT f.*, f.revenue - coalesce(b.revenue, 0) AS change_in_revenue
FROM figures f LEFT JOIN figures b ON b.order_month = f.order_month AND b.known_at = f.known_at - INTERVAL 1 MONTH

-- needs: fact_orders
-- Five measures by month, with year to date, prior month, prior year and growth, each computed afresh from the orders.
WITH months AS (
    SELECT m::DATE AS month FROM range(DATE '2015-09-01', DATE '2018-11-01', INTERVAL 1 MONTH) t(m)
), periods AS (
    SELECT month, 'm' AS kind, month AS first FROM months UNION ALL SELECT month, 'y', date_trunc('year', month)::DATE FROM months
), figures AS (
    SELECT p.month, p.kind, coalesce(sum(payment_value), 0)::DOUBLE AS revenue, count(order_id) AS orders, count(DISTINCT customer_id) AS customers,
        count(*) FILTER (delivery_performance = 'LATE') AS late
    FROM periods p LEFT JOIN fact_orders f ON f.order_purchase_date >= p.first AND f.order_purchase_date < p.month + INTERVAL 1 MONTH GROUP BY 1, 2
), long AS (
    SELECT month, kind, unnest(['total_revenue', 'total_orders', 'active_customers', 'average_order_value', 'late_delivery_rate']) AS measure,
        unnest([revenue, orders, customers, CASE WHEN orders > 0 THEN revenue / orders ELSE 0 END, CASE WHEN orders > 0 THEN late / orders ELSE 0 END]) AS value
    FROM figures
)
SELECT c.measure, c.month, c.value AS current_value, y.value AS year_to_date, p.value AS prior_month, q.value AS prior_year,
    CASE WHEN p.value <> 0 THEN (c.value - p.value) / p.value END AS growth
FROM long c JOIN long y ON y.kind = 'y' AND y.month = c.month AND y.measure = c.measure
JOIN long p ON p.kind = 'm' AND p.month = c.month - INTERVAL 1 MONTH AND p.measure = c.measure
JOIN long q ON q.kind = 'm' AND q.month = c.month - INTERVAL 12 MONTH AND q.measure = c.measure
WHERE c.kind = 'm' AND c.month >= DATE '2016-09-01'

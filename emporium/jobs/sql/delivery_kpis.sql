-- needs: fact_orders
-- Monthly on-time, late and pending orders, delivery days and SLA status.
WITH g AS (
    SELECT date_trunc('month', order_purchase_date)::DATE AS order_month,
        count(*) FILTER (WHERE delivery_performance = 'ON_TIME') AS on_time_orders,
        count(*) FILTER (WHERE delivery_performance = 'LATE') AS late_orders,
        count(*) FILTER (WHERE delivery_performance = 'PENDING') AS pending_orders,
        count(*) AS n, avg(actual_delivery_days) AS avg_delivery_days, avg(estimated_delivery_days) AS est
    FROM fact_orders GROUP BY 1
)
SELECT order_month, on_time_orders, late_orders, pending_orders, on_time_orders::DOUBLE / n AS on_time_rate,
    late_orders::DOUBLE / n AS late_rate, avg_delivery_days, est - avg_delivery_days AS delivery_gap,
    CASE WHEN est - avg_delivery_days >= 0 THEN 'Within SLA' WHEN est - avg_delivery_days < 0 THEN 'SLA Breached' END AS sla_status
FROM g

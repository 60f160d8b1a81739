-- needs: fact_orders
-- Monthly revenue against the same month last year and the year's average month.
WITH m AS (SELECT date_trunc('month', order_purchase_date)::DATE AS month, CAST(sum(payment_value) AS DECIMAL(38,2)) AS revenue
           FROM fact_orders WHERE order_purchase_date IS NOT NULL GROUP BY 1)
SELECT a.month, a.revenue, CAST(coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS revenue_same_month_last_year,
    CASE WHEN coalesce(b.revenue, 0) <> 0 THEN a.revenue::DOUBLE / b.revenue::DOUBLE END AS seasonality_index,
    avg(a.revenue::DOUBLE) OVER (PARTITION BY year(a.month)) AS monthly_revenue_average,
    a.revenue::DOUBLE / avg(a.revenue::DOUBLE) OVER (PARTITION BY year(a.month)) - 1 AS month_vs_average
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 12 MONTH

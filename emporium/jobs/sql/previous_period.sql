-- needs: fact_orders
-- Monthly revenue and orders beside one, three and twelve months before, 2016-09 to 2018-10.
WITH months AS (SELECT CAST(d AS DATE) AS month FROM range(DATE '2016-09-01', DATE '2018-11-01', INTERVAL 1 MONTH) t(d)),
m AS (SELECT date_trunc('month', order_purchase_date)::DATE AS month, sum(payment_value) AS revenue, count(*) AS orders
      FROM fact_orders WHERE order_purchase_date IS NOT NULL GROUP BY 1)
SELECT months.month,
    CAST(coalesce(c.revenue, 0) AS DECIMAL(38,2)) AS revenue, coalesce(c.orders, 0) AS orders,
    CAST(coalesce(p1.revenue, 0) AS DECIMAL(38,2)) AS revenue_prev_month,
    CAST(coalesce(p3.revenue, 0) AS DECIMAL(38,2)) AS revenue_prev_quarter,
    CAST(coalesce(p12.revenue, 0) AS DECIMAL(38,2)) AS revenue_prev_year,
    coalesce(p1.orders, 0) AS orders_prev_month
FROM months
LEFT JOIN m c ON c.month = months.month
LEFT JOIN m p1 ON p1.month = months.month - INTERVAL 1 MONTH
LEFT JOIN m p3 ON p3.month = months.month - INTERVAL 3 MONTH
LEFT JOIN m p12 ON p12.month = months.month - INTERVAL 12 MONTH

-- needs: fact_orders
-- Revenue and orders for each month of 2018, empty months as zero.
WITH months AS (SELECT make_date(2018, m, 1) AS month FROM range(1, 13) t(m)),
g AS (
    SELECT date_trunc('month', order_purchase_date)::DATE AS month, sum(payment_value) AS revenue, count(*) AS orders
    FROM fact_orders WHERE year(order_purchase_date) = 2018 GROUP BY 1
)
SELECT months.month, CAST(coalesce(g.revenue, 0) AS DECIMAL(38,2)) AS revenue, coalesce(g.orders, 0) AS orders
FROM months LEFT JOIN g USING (month)

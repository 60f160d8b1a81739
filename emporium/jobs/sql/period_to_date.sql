-- needs: fact_orders
-- Daily revenue and orders with month-, quarter- and year-to-date totals, 2016-09-01 to 2018-10-31.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-09-01', DATE '2018-11-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT order_purchase_date AS day, sum(payment_value) AS revenue, count(*) AS orders FROM fact_orders GROUP BY 1),
j AS (SELECT days.day, CAST(coalesce(daily.revenue, 0) AS DECIMAL(38,2)) AS revenue, coalesce(daily.orders, 0) AS orders FROM days LEFT JOIN daily USING (day))
SELECT day, revenue, orders,
    CAST(sum(revenue) OVER (PARTITION BY year(day), month(day) ORDER BY day) AS DECIMAL(38,2)) AS revenue_mtd,
    CAST(sum(revenue) OVER (PARTITION BY year(day), quarter(day) ORDER BY day) AS DECIMAL(38,2)) AS revenue_qtd,
    CAST(sum(revenue) OVER (PARTITION BY year(day) ORDER BY day) AS DECIMAL(38,2)) AS revenue_ytd,
    sum(orders) OVER (PARTITION BY year(day), month(day) ORDER BY day) AS orders_mtd,
    sum(orders) OVER (PARTITION BY year(day), quarter(day) ORDER BY day) AS orders_qtd,
    sum(orders) OVER (PARTITION BY year(day) ORDER BY day) AS orders_ytd
FROM j

-- needs: fact_orders
-- Delivered orders, revenue and average value per year and quarter.
SELECT CAST(year(order_purchase_date) AS INTEGER) AS year, CAST(quarter(order_purchase_date) AS INTEGER) AS quarter,
       count(*) AS orders, CAST(sum(payment_value) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_order_value
FROM fact_orders WHERE order_status = 'DELIVERED' AND order_purchase_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 LIMIT 20

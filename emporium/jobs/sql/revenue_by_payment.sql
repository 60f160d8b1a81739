-- needs: fact_orders
-- Orders, revenue and average value per payment method combination.
SELECT payment_type, count(*) AS orders, CAST(sum(payment_value) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_order_value
FROM fact_orders WHERE payment_type IS NOT NULL GROUP BY payment_type

-- needs: fact_orders
-- Months more than two population deviations from their year's monthly mean.
WITH m AS (SELECT date_trunc('month', order_purchase_date)::DATE AS month, CAST(sum(payment_value) AS DECIMAL(38,2)) AS revenue
           FROM fact_orders WHERE order_purchase_date IS NOT NULL GROUP BY 1),
z AS (SELECT month, revenue,
        CASE WHEN stddev_pop(revenue::DOUBLE) OVER (PARTITION BY year(month)) > 0
             THEN (revenue::DOUBLE - avg(revenue::DOUBLE) OVER (PARTITION BY year(month))) / stddev_pop(revenue::DOUBLE) OVER (PARTITION BY year(month))
             ELSE 0 END AS z_score FROM m)
SELECT month, revenue, z_score, abs(z_score) > 2 AS is_anomaly,
    CASE WHEN abs(z_score) > 2 AND z_score > 0 THEN 'up' WHEN abs(z_score) > 2 AND z_score < 0 THEN 'down' ELSE 'none' END AS direction
FROM z

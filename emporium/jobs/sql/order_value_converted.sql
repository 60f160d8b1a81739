-- needs: fact_orders
-- Order values converted at 0.20, rounded half up to 2 decimals.
SELECT order_id,
    CAST(round(payment_value * CAST(0.20 AS DECIMAL(18,6)), 2) AS DECIMAL(28,2)) AS payment_value_converted,
    CAST(round(total_value * CAST(0.20 AS DECIMAL(18,6)), 2) AS DECIMAL(28,2)) AS total_value_converted
FROM fact_orders

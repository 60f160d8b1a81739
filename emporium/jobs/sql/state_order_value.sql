-- needs: fact_orders, dim_customers
-- States with the highest average delivered order value among busy states.
WITH g AS (
    SELECT c.customer_state, count(*) AS orders, avg(f.payment_value)::DOUBLE AS avg_order_value
    FROM fact_orders f JOIN dim_customers c USING (customer_id)
    WHERE f.order_status = 'DELIVERED' AND c.customer_state IS NOT NULL GROUP BY 1 HAVING count(*) > 100
)
SELECT CAST(row_number() OVER (ORDER BY avg_order_value DESC, customer_state) AS INTEGER) AS rank, customer_state, orders, avg_order_value
FROM g ORDER BY avg_order_value DESC, customer_state LIMIT 10

-- needs: fact_orders, dim_customers
-- The ten customer states with the most revenue.
WITH g AS (
    SELECT c.customer_state, CAST(sum(f.payment_value) AS DECIMAL(38,2)) AS revenue, count(*) AS orders
    FROM fact_orders f JOIN dim_customers c USING (customer_id)
    WHERE c.customer_state IS NOT NULL GROUP BY c.customer_state
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_state) AS INTEGER) AS rank, customer_state, revenue, orders
FROM g ORDER BY revenue DESC, customer_state LIMIT 10

-- needs: fact_orders, dim_customers
-- Revenue of the five highest-revenue states (ties kept) and its share.
WITH s AS (
    SELECT c.customer_state, CAST(sum(f.payment_value) AS DECIMAL(38,2)) AS revenue
    FROM fact_orders f JOIN dim_customers c USING (customer_id) GROUP BY 1
), r AS (SELECT revenue, rank() OVER (ORDER BY revenue DESC) AS rk FROM s)
SELECT count(*) AS top_states, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS top_revenue,
    CASE WHEN (SELECT sum(payment_value) FROM fact_orders) <> 0
         THEN coalesce(sum(revenue), 0)::DOUBLE / (SELECT sum(payment_value) FROM fact_orders)::DOUBLE ELSE 0 END AS concentration
FROM r WHERE rk <= 5

-- needs: fact_orders, dim_customers
-- Each customer's revenue and the share of all revenue held by customers earning at least as much.
WITH r AS (
    SELECT c.customer_id, CAST(coalesce(s.rev, 0) AS DECIMAL(38,2)) AS revenue
    FROM dim_customers c LEFT JOIN (SELECT customer_id, sum(payment_value) AS rev FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY 1) s USING (customer_id)
)
SELECT customer_id, revenue,
    CASE WHEN sum(revenue) OVER () <> 0 THEN (sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / (sum(revenue) OVER ())::DOUBLE ELSE 0 END AS cumulative_share
FROM r

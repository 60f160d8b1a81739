-- needs: fact_orders, dim_customers
-- ABC class per customer from the exact cumulative revenue share.
WITH r AS (
    SELECT c.customer_id, CAST(coalesce(s.rev, 0) AS DECIMAL(38,2)) AS revenue
    FROM dim_customers c LEFT JOIN (SELECT customer_id, sum(payment_value) AS rev FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY 1) s USING (customer_id)
), c AS (
    SELECT customer_id, revenue, sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto, sum(revenue) OVER () AS total FROM r
)
SELECT customer_id, revenue, CASE WHEN total <> 0 THEN upto::DOUBLE / total::DOUBLE ELSE 0 END AS cumulative_share,
    CASE WHEN total = 0 OR upto * 100 <= total * 80 THEN 'A - High Value' WHEN upto * 100 <= total * 95 THEN 'B - Medium Value' ELSE 'C - Low Value' END AS abc_class
FROM c

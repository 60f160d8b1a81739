-- needs: fact_orders, dim_customers
-- Revenue of the top 20 percent of customers, ties at the cut kept.
WITH r AS (
    SELECT c.customer_id, CAST(coalesce(s.rev, 0) AS DECIMAL(38,2)) AS revenue
    FROM dim_customers c LEFT JOIN (SELECT customer_id, sum(payment_value) AS rev FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY 1) s USING (customer_id)
), t AS (SELECT count(*) AS total_customers, CAST(round(count(*) * 0.2) AS BIGINT) AS top_n, sum(revenue) AS total FROM r),
ranked AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC) AS pos FROM r),
cut AS (SELECT min(revenue) AS v FROM ranked, t WHERE pos <= t.top_n)
SELECT t.total_customers, t.top_n,
    (SELECT count(*) FROM r, cut WHERE t.top_n > 0 AND r.revenue >= cut.v) AS top_customers,
    CAST(coalesce((SELECT sum(revenue) FROM r, cut WHERE t.top_n > 0 AND r.revenue >= cut.v), 0) AS DECIMAL(38,2)) AS top_revenue,
    CASE WHEN t.total <> 0 THEN coalesce((SELECT sum(revenue) FROM r, cut WHERE t.top_n > 0 AND r.revenue >= cut.v), 0)::DOUBLE / t.total::DOUBLE ELSE 0 END AS contribution
FROM t

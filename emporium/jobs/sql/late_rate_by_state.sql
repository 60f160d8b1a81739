-- needs: fact_orders, dim_customers
-- Delivered and late orders per state, worst fifteen.
WITH g AS (
    SELECT c.customer_state, count(*) AS delivered, count(*) FILTER (WHERE f.delivery_performance = 'LATE') AS late
    FROM fact_orders f JOIN dim_customers c USING (customer_id)
    WHERE f.order_status = 'DELIVERED' AND c.customer_state IS NOT NULL GROUP BY 1
), p AS (
    SELECT *, CAST((2 * late * 10000 + delivered) // (2 * delivered) AS DOUBLE) / 100 AS late_pct FROM g
)
SELECT CAST(row_number() OVER (ORDER BY late_pct DESC, delivered DESC, customer_state) AS INTEGER) AS rank,
       customer_state, delivered, late, late_pct
FROM p ORDER BY late_pct DESC, delivered DESC, customer_state LIMIT 15

-- needs: silver_customers, fact_orders
-- Customer dimension with lifetime order statistics as of 2018-12-31.
WITH s AS (
    SELECT customer_id, min(order_purchase_timestamp) AS first_order_date, max(order_purchase_timestamp) AS last_order_date,
           count(DISTINCT order_id) AS total_orders, sum(payment_value) AS total_spent
    FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
    coalesce(st.state_name, c.customer_state) AS customer_state_name,
    s.first_order_date, s.last_order_date,
    CAST(coalesce(s.total_orders, 0) AS BIGINT) AS total_orders,
    CAST(coalesce(s.total_spent, 0) AS DECIMAL(28,2)) AS total_spent,
    CAST(DATE '2018-12-31' - CAST(s.last_order_date AS DATE) AS INTEGER) AS recency_days,
    CASE WHEN coalesce(s.total_orders, 0) > 0 THEN CAST((sign(CAST(s.total_spent * 100 AS HUGEINT)) * ((2 * abs(CAST(s.total_spent * 100 AS HUGEINT)) + (s.total_orders)) // (2 * (s.total_orders)))) AS DOUBLE) / 100 ELSE 0.0 END AS avg_order_value,
    CAST(CAST(s.last_order_date AS DATE) - CAST(s.first_order_date AS DATE) AS INTEGER) AS customer_lifetime_days,
    TIMESTAMP '1900-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current
FROM silver_customers c
LEFT JOIN s USING (customer_id)
LEFT JOIN state_names st ON upper(st.state_code) = upper(c.customer_state)

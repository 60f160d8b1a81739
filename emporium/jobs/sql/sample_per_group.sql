-- needs: dim_customers
-- The three customers with the most spend in each state.
SELECT customer_state, CAST(position AS INTEGER) AS position, customer_id, total_spent, total_orders FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY total_spent DESC, customer_id) AS position
    FROM dim_customers WHERE customer_state IS NOT NULL
) WHERE position <= 3

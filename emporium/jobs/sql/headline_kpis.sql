-- needs: fact_orders, dim_customers
-- Headline figures over all orders (no filters).
SELECT CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS orders,
    CASE WHEN (SELECT count(*) FROM fact_orders) > 0 THEN count(*)::DOUBLE / (SELECT count(*) FROM fact_orders) ELSE 0 END AS order_share,
    count(DISTINCT customer_id) AS customers, coalesce(avg(avg_review_score), 0) AS avg_review,
    min(order_purchase_date) AS first_date, max(order_purchase_date) AS last_date
FROM fact_orders f

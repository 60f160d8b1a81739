-- needs: fact_orders
-- Orders and revenue per status; review and delivery days over reviewed orders.
SELECT order_status, count(*) AS orders, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS revenue,
       avg(avg_review_score) FILTER (WHERE review_count > 0) AS avg_review,
       avg(actual_delivery_days) FILTER (WHERE review_count > 0) AS avg_delivery_days
FROM fact_orders GROUP BY order_status

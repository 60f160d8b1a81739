-- needs: fact_orders
-- Per-customer behaviour features from delivered orders.
WITH g AS (
    SELECT customer_id, avg(payment_value)::DOUBLE AS avg_order_value, avg(max_installments) AS avg_installments,
        avg(avg_review_score) AS avg_review_score,
        avg(coalesce(actual_delivery_days - estimated_delivery_days, 0)) AS avg_delivery_delta,
        count(*) AS order_count, sum(total_freight) AS freight, sum(total_value) AS total
    FROM fact_orders WHERE order_status = 'DELIVERED' GROUP BY customer_id
)
SELECT customer_id, avg_order_value, coalesce(avg_installments, 1.0) AS avg_installments,
    coalesce(avg_review_score, 3.0) AS avg_review_score, coalesce(avg_delivery_delta, 0.0) AS avg_delivery_delta, order_count,
    CAST(round(CAST(least(greatest(freight::DOUBLE / CASE WHEN total = 0 THEN 1 ELSE total::DOUBLE END, 0.0), 1.0) AS DECIMAL(38,12)), 4) AS DOUBLE) AS freight_ratio
FROM g

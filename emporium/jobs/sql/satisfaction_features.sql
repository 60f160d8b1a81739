-- needs: fact_orders
-- Delivered orders with satisfaction features and labels where reviewed.
SELECT order_id, CAST(coalesce(actual_delivery_days - estimated_delivery_days, 0) AS INTEGER) AS delivery_delta,
    CAST(round(CAST(least(greatest(total_freight::DOUBLE / CASE WHEN payment_value = 0 THEN 1 ELSE payment_value::DOUBLE END, 0.0), 1.0) AS DECIMAL(38,12)), 4) AS DOUBLE) AS freight_ratio,
    max_installments, payment_value::DOUBLE AS payment_value,
    CASE WHEN review_count > 0 THEN CASE WHEN avg_review_score >= 4 THEN 'POSITIVE' WHEN avg_review_score >= 3 THEN 'NEUTRAL' ELSE 'NEGATIVE' END END AS label
FROM fact_orders WHERE order_status = 'DELIVERED'

-- needs: fact_orders
-- Labelled delivered or canceled orders for late-delivery prediction.
SELECT order_id, CAST(actual_delivery_days > estimated_delivery_days AS INTEGER) AS is_late,
    total_freight::DOUBLE AS total_freight, payment_value::DOUBLE AS payment_value, estimated_delivery_days,
    CAST(month(order_purchase_date) AS INTEGER) AS purchase_month,
    CAST(dayofweek(order_purchase_date) IN (0, 6) AS INTEGER) AS is_weekend_purchase, actual_delivery_days
FROM fact_orders
WHERE order_status IN ('DELIVERED', 'CANCELED') AND actual_delivery_days IS NOT NULL AND estimated_delivery_days IS NOT NULL

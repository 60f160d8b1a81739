-- needs: silver_orders
-- Orders handed to the carrier or delivered before they were purchased.
SELECT order_id, 'carrier_before_purchase' AS rule, order_purchase_timestamp AS earlier_time, order_delivered_carrier_date AS later_time
FROM silver_orders WHERE order_delivered_carrier_date < order_purchase_timestamp
UNION ALL
SELECT order_id, 'delivered_before_purchase', order_purchase_timestamp, order_delivered_customer_date
FROM silver_orders WHERE order_delivered_customer_date < order_purchase_timestamp

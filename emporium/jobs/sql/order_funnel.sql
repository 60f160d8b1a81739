-- needs: silver_orders
-- Monthly order counts per status stage with cancellation and fulfilment rates.
SELECT date_trunc('month', order_purchase_date)::DATE AS order_month, count(*) AS all_orders,
    count(*) FILTER (WHERE order_status = 'DELIVERED') AS orders_delivered,
    count(*) FILTER (WHERE order_status = 'SHIPPED') AS orders_shipped,
    count(*) FILTER (WHERE order_status = 'CANCELED') AS orders_canceled,
    count(*) FILTER (WHERE order_status = 'PROCESSING') AS orders_processing,
    count(*) FILTER (WHERE order_status = 'INVOICED') AS orders_invoiced,
    (count(*) FILTER (WHERE order_status = 'CANCELED'))::DOUBLE / count(*) AS cancellation_rate,
    (count(*) FILTER (WHERE order_status = 'DELIVERED'))::DOUBLE / count(*) AS fulfillment_rate
FROM silver_orders GROUP BY 1

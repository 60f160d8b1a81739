-- needs: silver_orders, silver_order_items
-- One row per order line with its order's customer and purchase date.
SELECT i.order_item_key, i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
       o.order_purchase_date, CAST(strftime(o.order_purchase_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       i.price, i.freight_value, i.total_item_value
FROM silver_order_items i JOIN silver_orders o USING (order_id)

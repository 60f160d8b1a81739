-- needs: fact_orders
-- Monthly orders, lines, average order value, items per order and basket size.
SELECT date_trunc('month', order_purchase_date)::DATE AS order_month, count(*) AS total_orders,
    CAST(sum(total_items) AS BIGINT) AS total_order_items,
    sum(payment_value)::DOUBLE / count(*) AS average_order_value,
    sum(total_items)::DOUBLE / count(*) AS average_items_per_order,
    coalesce(avg(total_product_value) FILTER (WHERE total_items > 0)::DOUBLE, 0) AS average_basket_size
FROM fact_orders GROUP BY 1

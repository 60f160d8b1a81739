-- needs: fact_orders
-- Monthly multi-item orders, cross-sell rate and distinct products per order.
SELECT date_trunc('month', order_purchase_date)::DATE AS order_month,
    count(*) FILTER (WHERE total_items > 1) AS multi_item_orders,
    (count(*) FILTER (WHERE total_items > 1))::DOUBLE / count(*) AS cross_sell_rate,
    avg(distinct_products) AS avg_distinct_products
FROM fact_orders GROUP BY 1

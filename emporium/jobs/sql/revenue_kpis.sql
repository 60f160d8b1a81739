-- needs: fact_orders
-- Monthly revenue, per-order and per-customer revenue, margins and freight share.
WITH g AS (
    SELECT date_trunc('month', order_purchase_date)::DATE AS order_month,
        CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS total_revenue, count(*) AS n,
        count(DISTINCT customer_id) AS customers,
        CAST(coalesce(sum(total_product_value), 0) AS DECIMAL(38,2)) AS total_product_value,
        CAST(coalesce(sum(total_freight), 0) AS DECIMAL(38,2)) AS total_freight,
        CAST(coalesce(sum(profit_margin), 0) AS DECIMAL(38,2)) AS total_profit_margin,
        avg(profit_margin_pct) AS avg_profit_margin_pct
    FROM fact_orders GROUP BY 1
)
SELECT order_month, total_revenue, 'R$ ' || format('{:,.2f}', total_revenue) AS total_revenue_formatted,
    CASE WHEN n > 0 THEN total_revenue::DOUBLE / n ELSE 0 END AS revenue_per_order,
    CASE WHEN customers > 0 THEN total_revenue::DOUBLE / customers ELSE 0 END AS revenue_per_customer,
    total_product_value, total_freight, total_profit_margin, avg_profit_margin_pct,
    CASE WHEN total_product_value <> 0 THEN total_freight::DOUBLE / total_product_value::DOUBLE ELSE 0 END AS freight_share_of_product
FROM g

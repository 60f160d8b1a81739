-- needs: fact_order_items
-- Monthly active sellers, revenue and items per seller, top seller revenue.
WITH per AS (
    SELECT date_trunc('month', order_purchase_date)::DATE AS order_month, seller_id, sum(price) AS rev, count(*) AS lines
    FROM fact_order_items GROUP BY 1, 2
), g AS (
    SELECT order_month, count(seller_id) AS active_sellers, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS seller_revenue,
        sum(lines) AS lines, CAST(max(rev) FILTER (WHERE seller_id IS NOT NULL) AS DECIMAL(38,2)) AS top_seller_revenue
    FROM per GROUP BY 1
)
SELECT order_month, active_sellers, seller_revenue,
    CASE WHEN active_sellers > 0 THEN seller_revenue::DOUBLE / active_sellers ELSE 0 END AS revenue_per_seller,
    CASE WHEN active_sellers > 0 THEN lines::DOUBLE / active_sellers ELSE 0 END AS items_per_seller, top_seller_revenue
FROM g

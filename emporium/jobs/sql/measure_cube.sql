-- needs: fact_orders, silver_order_items, dim_products, dim_customers
-- Core measures for every subset of year, customer state and category.
WITH orders AS (
    SELECT f.*, year(f.order_purchase_date) AS order_year, c.customer_state FROM fact_orders f LEFT JOIN dim_customers c USING (customer_id)
), parts AS (
    SELECT o.order_id, p.category_name_english AS category, sum(i.price) AS item_revenue
    FROM orders o LEFT JOIN silver_order_items i USING (order_id) LEFT JOIN dim_products p USING (product_id) GROUP BY ALL
), split AS (
    SELECT o.*, p.category, p.item_revenue FROM orders o JOIN parts p USING (order_id)
), whole AS (
    SELECT o.*, NULL::VARCHAR AS category, (SELECT sum(p.item_revenue) FROM parts p WHERE p.order_id = o.order_id) AS item_revenue FROM orders o
), levels AS (
    SELECT grouping(order_year) AS a, grouping(customer_state) AS b, 0 AS c, order_year, customer_state, category, count(*) AS n, sum(payment_value) AS revenue,
        count(DISTINCT customer_id) AS customers, count(*) FILTER (delivery_performance = 'LATE') AS late, sum(avg_review_score) AS score, sum(item_revenue) AS item_revenue
    FROM split GROUP BY GROUPING SETS ((order_year, customer_state, category), (order_year, category), (customer_state, category), (category))
    UNION ALL
    SELECT grouping(order_year), grouping(customer_state), 1, order_year, customer_state, NULL, count(*), sum(payment_value),
        count(DISTINCT customer_id), count(*) FILTER (delivery_performance = 'LATE'), sum(avg_review_score), sum(item_revenue)
    FROM whole GROUP BY GROUPING SETS ((order_year, customer_state), (order_year), (customer_state), ())
)
SELECT concat_ws('+', CASE WHEN a = 0 THEN 'order_year' END, CASE WHEN b = 0 THEN 'customer_state' END, CASE WHEN c = 0 THEN 'category' END) AS level,
    order_year, customer_state, category, n AS total_orders, coalesce(revenue, 0) AS total_revenue, customers AS active_customers,
    revenue::DOUBLE / n AS average_order_value, late / n AS late_delivery_rate, score / n AS average_review_score, coalesce(item_revenue, 0) AS item_revenue
FROM levels WHERE n > 0

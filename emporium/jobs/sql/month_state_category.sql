-- needs: fact_orders, dim_customers, fact_order_items, dim_products
-- Orders, revenue and review by month, state and category in 2018; top fifty by revenue.
WITH cats AS (
    SELECT DISTINCT i.order_id, p.category_name_english AS category
    FROM fact_order_items i JOIN dim_products p USING (product_id)
), g AS (
    SELECT date_trunc('month', f.order_purchase_date)::DATE AS month, c.customer_state, cats.category,
        count(*) AS orders, CAST(sum(f.payment_value) AS DECIMAL(38,2)) AS revenue, avg(f.avg_review_score) AS avg_review
    FROM fact_orders f JOIN dim_customers c USING (customer_id) JOIN cats USING (order_id)
    WHERE year(f.order_purchase_date) = 2018 GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, month, customer_state, category) AS INTEGER) AS rank, month, customer_state, category, orders, revenue, avg_review
FROM g ORDER BY revenue DESC, month, customer_state, category LIMIT 50

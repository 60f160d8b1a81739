-- needs: fact_orders, dim_customers, fact_order_items, dim_products
-- Dense revenue ranks of customer states and product categories.
WITH b AS (
    SELECT 'state' AS dimension, c.customer_state AS member, CAST(sum(f.payment_value) AS DECIMAL(38,2)) AS revenue
    FROM fact_orders f JOIN dim_customers c USING (customer_id) GROUP BY 2
    UNION ALL
    SELECT 'category', p.category_name_english, CAST(sum(i.price) AS DECIMAL(38,2))
    FROM fact_order_items i JOIN dim_products p USING (product_id) GROUP BY 2
)
SELECT dimension, member, revenue, CAST(dense_rank() OVER (PARTITION BY dimension ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM b

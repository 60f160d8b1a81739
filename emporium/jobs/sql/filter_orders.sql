-- needs: fact_orders, dim_customers
-- Orders with customer location, no filter applied.
SELECT f.order_id, f.customer_id, c.customer_state, c.customer_city, f.order_status, f.order_purchase_date, f.payment_value,
    f.total_value, f.avg_review_score, f.delivery_performance
FROM fact_orders f LEFT JOIN dim_customers c USING (customer_id)

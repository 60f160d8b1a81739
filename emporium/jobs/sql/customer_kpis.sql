-- needs: fact_orders, dim_customers
-- Monthly active customers, customer base, review score and five-star share.
SELECT date_trunc('month', order_purchase_date)::DATE AS order_month, count(DISTINCT customer_id) AS active_customers,
    (SELECT count(*) FROM dim_customers) AS total_customer_base, avg(avg_review_score) AS average_review_score,
    (count(*) FILTER (WHERE avg_review_score >= 4.5))::DOUBLE / count(*) AS five_star_share
FROM fact_orders GROUP BY 1

-- needs: fact_orders
-- Monthly review score, low and high review orders and satisfaction rate.
SELECT date_trunc('month', order_purchase_date)::DATE AS order_month, avg(avg_review_score) AS avg_review_score,
    count(*) FILTER (WHERE avg_review_score > 0 AND avg_review_score < 3) AS low_review_orders,
    count(*) FILTER (WHERE avg_review_score >= 4) AS high_review_orders,
    (count(*) FILTER (WHERE avg_review_score >= 4))::DOUBLE / count(*) AS satisfaction_rate
FROM fact_orders GROUP BY 1

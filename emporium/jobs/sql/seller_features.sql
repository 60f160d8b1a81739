-- needs: dim_sellers, fact_order_items, fact_orders
-- Per-seller sales figures with per-line review, delay and cancellation means.
WITH per AS (
    SELECT i.seller_id, avg(f.avg_review_score) AS r, avg(coalesce(f.actual_delivery_days - f.estimated_delivery_days, 0)) AS d,
        avg(CASE WHEN f.order_status IN ('CANCELED', 'UNAVAILABLE') THEN 1 ELSE 0 END) * 100 AS c
    FROM fact_order_items i JOIN fact_orders f USING (order_id) WHERE i.seller_id IS NOT NULL GROUP BY 1
)
SELECT s.seller_id, s.seller_city, s.seller_state, s.total_revenue, s.total_orders, s.total_items_sold, s.avg_item_price,
    coalesce(per.r, 3.0) AS avg_review_score, coalesce(per.d, 0.0) AS avg_delivery_delay, coalesce(per.c, 0.0) AS cancellation_rate
FROM dim_sellers s LEFT JOIN per USING (seller_id)

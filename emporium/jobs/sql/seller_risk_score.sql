-- needs: seller_features, dim_sellers, fact_order_items, fact_orders
-- Weighted seller risk score from review, delay and cancellation.
SELECT seller_id, CAST(round(CAST(0.4 * (5 - least(greatest(avg_review_score, 1), 5)) + 0.35 * least(greatest(avg_delivery_delay, 0), 30) / 30
    + 0.25 * least(greatest(cancellation_rate, 0), 100) / 100 AS DECIMAL(38,12)), 4) AS DOUBLE) AS risk_score
FROM seller_features

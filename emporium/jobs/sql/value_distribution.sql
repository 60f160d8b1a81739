-- needs: silver_reviews, fact_orders
-- Review score frequencies and a 40-bin histogram of payments over [0, 1000).
WITH b AS (
    SELECT CASE WHEN payment_value < 0 THEN 0 WHEN payment_value >= 1000 THEN 41
                ELSE CAST(floor(payment_value * 40 / 1000) AS BIGINT) + 1 END AS bucket
    FROM fact_orders WHERE payment_value IS NOT NULL
)
SELECT 'review_score' AS part, review_score AS bucket, count(*) AS count FROM silver_reviews GROUP BY review_score
UNION ALL
SELECT 'payment_value', g.bucket, count(b.bucket) FROM range(0, 42) g(bucket) LEFT JOIN b USING (bucket) GROUP BY g.bucket

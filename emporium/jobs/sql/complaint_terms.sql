-- needs: silver_reviews
-- Words of negative and positive review comments with their odds ratio.
WITH judged AS (
    SELECT review_sentiment = 'NEGATIVE' AS bad, list_distinct(regexp_extract_all(lower(review_comment_message), '(?:\p{L}\p{M}*)+')) AS words
    FROM silver_reviews WHERE has_comment AND review_sentiment IN ('NEGATIVE', 'POSITIVE')
), totals AS (SELECT count(*) FILTER (bad) AS n, count(*) FILTER (NOT bad) AS p FROM judged),
counts AS (
    SELECT word, count(*) FILTER (bad) AS negative_reviews, count(*) FILTER (NOT bad) AS positive_reviews
    FROM (SELECT bad, unnest(words) AS word FROM judged) GROUP BY 1
)
SELECT counts.*, ((negative_reviews + 0.5::DOUBLE) / (n - negative_reviews + 0.5::DOUBLE)) / ((positive_reviews + 0.5::DOUBLE) / (p - positive_reviews + 0.5::DOUBLE)) AS odds_ratio
FROM counts, totals

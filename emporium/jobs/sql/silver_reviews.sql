-- Current reviews keyed by review id alone.
WITH keyed AS (
    SELECT NULLIF(trim(review_id), '') AS review_id, trim(order_id) AS order_id, * EXCLUDE (review_id, order_id)
    FROM raw_reviews WHERE NULLIF(trim(review_id), '') IS NOT NULL
), latest AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY file_modified DESC, source_file DESC, order_id DESC, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) = 1
), typed AS (
    SELECT review_id, order_id,
        CASE WHEN regexp_full_match(trim(review_score), '[0-9]+(\.0+)?') THEN CAST(regexp_extract(trim(review_score), '^([0-9]+)', 1) AS BIGINT) END AS review_score,
        NULLIF(review_comment_title, '') AS review_comment_title,
        NULLIF(review_comment_message, '') AS review_comment_message,
        coalesce(regexp_matches(review_comment_message, '\S'), false) AS has_comment,
        CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_creation_date,
        CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp
    FROM latest
)
SELECT review_id, order_id, review_score,
    CASE WHEN review_score >= 4 THEN 'POSITIVE' WHEN review_score = 3 THEN 'NEUTRAL' WHEN review_score <= 2 THEN 'NEGATIVE' END AS review_sentiment,
    review_comment_title, review_comment_message, has_comment, review_creation_date, review_answer_timestamp,
    CAST(date_diff('hour', date_trunc('hour', review_creation_date), date_trunc('hour', review_answer_timestamp)) AS BIGINT) AS response_time_hours
FROM typed

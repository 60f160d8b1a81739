-- Queries, credits and time of each tagged nightly refresh run.
SELECT split_part(query_tag, ':', 1) AS run, count(*) AS queries, coalesce(sum(credits_used_cloud_services), 0)::DOUBLE AS credits,
    sum(total_elapsed_time) / 1000.0 AS total_elapsed_sec, min(start_time) AS first_start, max(start_time) AS last_start
FROM query_log WHERE starts_with(query_tag, 'nightly_refresh_') GROUP BY 1

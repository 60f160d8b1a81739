-- Scale advice per warehouse and size from the week before 2025-02-01.
WITH g AS (
    SELECT warehouse_name, warehouse_size, avg(total_elapsed_time) / 1000 AS avg_elapsed_sec,
        avg(queued_overload_time) / 1000 AS avg_queue_sec, max(query_load_percent) AS max_load_pct, count(*) AS query_count
    FROM query_log
    WHERE start_time >= TIMESTAMP '2025-01-25 00:00:00' AND start_time < TIMESTAMP '2025-02-01 00:00:00' AND warehouse_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CASE WHEN avg_queue_sec > 30 THEN 'scale_up' WHEN max_load_pct > 0 AND max_load_pct < 30 THEN 'scale_down'
               ELSE 'keep_current' END AS recommendation FROM g
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, 0, 'insufficient_data' WHERE NOT EXISTS (SELECT 1 FROM g)

SELECT sync_date, sync_time, rows_added, rows_loaded,
    100 * rows_loaded / expected AS progress_pct,
    rows_added / epoch(waited) AS rows_per_second,
    (expected - rows_loaded) / rows_per_second AS eta_seconds
FROM (
    SELECT sync_date, sync_time, count(DISTINCT id) AS rows_added,
        (sum(rows_added) OVER run)::BIGINT AS rows_loaded,
        sum(rows_added) OVER (PARTITION BY sync_date) AS expected,
        sync_time - lag(sync_time) OVER run AS waited
    FROM ods_logs GROUP BY sync_date, sync_time
    WINDOW run AS (PARTITION BY sync_date ORDER BY sync_time)
)

-- uses: raw/page_audit, shared/items, streams/ingested_logs
WITH gaps AS (
    SELECT page_id, fetched_at, source_total,
        fetched_at <= lag(fetched_at) OVER (ORDER BY fetched_at, page_id) + INTERVAL 1 HOUR AS goes_on
    FROM log_pages JOIN page_audit USING (page_id)
), placed AS (
    SELECT *, max(if(goes_on, NULL, fetched_at)) OVER (ORDER BY fetched_at, page_id) AS run_start,
        run_start + to_seconds(((epoch_us(fetched_at) - epoch_us(run_start)) // 5000000 + 1) * 5) AS check_time
    FROM gaps
), counted AS (
    SELECT run_start, check_time,
        (SELECT count(*) FROM ingested_logs
            WHERE sync_time >= check_time - INTERVAL 5 SECOND AND sync_time < check_time) AS rows_added,
        (SELECT count(DISTINCT id) FROM ods_logs)
            + (SELECT count(*) FROM ingested_logs WHERE sync_time < check_time) AS stored_logs,
        (SELECT count(DISTINCT id) FROM items
            WHERE kind = 'log' AND fetched_at >= run_start AND fetched_at < check_time) AS run_seen,
        (SELECT max(source_total) FROM gaps WHERE fetched_at >= run_start AND fetched_at < check_time) AS source_total
    FROM (SELECT DISTINCT run_start, check_time FROM placed)
), paced AS (
    SELECT *, epoch(check_time - coalesce(lag(check_time) OVER in_run, run_start)) AS seconds,
        run_seen - coalesce(lag(run_seen) OVER in_run, 0) AS newly_seen
    FROM counted WINDOW in_run AS (PARTITION BY run_start ORDER BY check_time)
)
SELECT * EXCLUDE (seconds, newly_seen), rows_added / seconds AS rows_per_second,
    100.0::DOUBLE * run_seen / nullif(source_total, 0) AS progress_pct,
    if(source_total < run_seen, 0, source_total - run_seen) / (nullif(newly_seen, 0) / seconds) AS eta_seconds
FROM paced

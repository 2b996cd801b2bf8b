-- uses: raw/fetched_logs
SELECT make_timestamp((created_at + 8 * 3600) * 1000000)::DATE AS log_date,
    count(*) AS source_count,
    max(id) AS source_max_id,
    count(*) FILTER (is_stored) AS stored_count,
    count(*) FILTER (is_above_mark) AS backlog_count,
    source_count - stored_count - backlog_count AS hole_count
FROM (
    SELECT *, id IN (SELECT id FROM ods_logs) AS is_stored, id > (SELECT coalesce(max(id), 0) FROM ods_logs) AS is_above_mark
    FROM fetched_logs
) GROUP BY 1

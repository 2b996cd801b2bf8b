SELECT table_name,
    max(sync_time) AS last_sync_time,
    coalesce(last(created_at ORDER BY sync_date, created_at) FILTER (created_at IS NOT NULL), 0) AS last_max_created_at,
    count(DISTINCT (id, sync_date)) AS total_records,
    max(sync_date) AS last_sync_date
FROM (
    SELECT 'ods_logs' AS table_name, id, sync_date, sync_time, created_at FROM ods_logs
    UNION ALL SELECT 'ods_users', id, sync_date, sync_time, NULL FROM ods_users
    UNION ALL SELECT 'ods_channels', id, sync_date, sync_time, NULL FROM ods_channels
) GROUP BY table_name

-- uses: raw/incremental_sync, raw/user_snapshots, raw/channel_snapshots, shared/fetched_users, shared/fetched_channels
WITH ods_logs AS (SELECT DISTINCT * FROM main.ods_logs UNION ALL FROM incremental_sync),
ods_users AS (FROM user_snapshots),
ods_channels AS (FROM channel_snapshots),
stored AS (
    SELECT 'ods_logs' AS table_name, id, type, created_at, id IN (SELECT id FROM incremental_sync) AS loaded FROM ods_logs
    UNION ALL
    SELECT 'ods_users', id, NULL, NULL, f.id IS NOT NULL FROM ods_users LEFT JOIN fetched_users f USING (id, sync_date)
    UNION ALL
    SELECT 'ods_channels', id, NULL, NULL, f.id IS NOT NULL
    FROM ods_channels LEFT JOIN fetched_channels f USING (id, sync_date)
),
scoped AS (
    SELECT table_name, 'table' AS scope, NULL::INT AS type, id, created_at, loaded
    FROM (VALUES ('ods_logs'), ('ods_users'), ('ods_channels')) names(table_name) LEFT JOIN stored USING (table_name)
    UNION ALL
    SELECT table_name, 'type', type, id, created_at, loaded FROM stored WHERE table_name = 'ods_logs'
)
SELECT counted.*, total_records, last_sync_time, last_max_created_at
FROM (
    SELECT table_name, scope, type, count(id) AS row_count, count(DISTINCT id) AS id_count,
        count(*) FILTER (loaded) AS loaded_count, min(id) AS min_id, max(id) AS max_id,
        min(created_at) AS min_created_at, max(created_at) AS max_created_at
    FROM scoped GROUP BY ALL
) counted
LEFT JOIN {{raw/load_records}} books ON books.table_name = counted.table_name AND scope = 'table'

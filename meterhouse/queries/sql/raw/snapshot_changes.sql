-- uses: shared/fetched_users, shared/fetched_channels
SELECT table_name, sync_date, count(*) AS row_count,
    count(*) FILTER (origins = ['fetched']) AS inserted_count,
    count(*) FILTER (len(origins) = 2) AS replaced_count
FROM (
    SELECT table_name, sync_date, id, list(DISTINCT origin) AS origins
    FROM (
        SELECT 'ods_users' AS table_name, sync_date, id, 'stored' AS origin FROM ods_users
        UNION ALL SELECT 'ods_users', sync_date, id, 'fetched' FROM fetched_users
        UNION ALL SELECT 'ods_channels', sync_date, id, 'stored' FROM ods_channels
        UNION ALL SELECT 'ods_channels', sync_date, id, 'fetched' FROM fetched_channels
    ) GROUP BY ALL
) GROUP BY ALL

-- uses: shared/fetched_channels
SELECT DISTINCT * FROM ods_channels ANTI JOIN fetched_channels USING (id, sync_date)
UNION ALL
FROM fetched_channels

-- uses: shared/fetched_users
SELECT DISTINCT * FROM ods_users ANTI JOIN fetched_users USING (id, sync_date)
UNION ALL
FROM fetched_users

-- uses: raw/fetched_logs
FROM fetched_logs WHERE id > (SELECT coalesce(max(id), 0) FROM ods_logs)

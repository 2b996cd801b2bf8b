-- uses: raw/fetched_logs
FROM fetched_logs ANTI JOIN ods_logs USING (id)

-- uses: streams/ingested_logs
SELECT DISTINCT *, false AS is_new FROM ods_logs
UNION ALL
SELECT *, true FROM ingested_logs

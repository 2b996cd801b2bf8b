-- The last 30 days are computed with the appended logs, the others without them.
-- uses: raw/incremental_sync, metrics/daily_summary
WITH ods_logs AS (FROM main.ods_logs UNION ALL FROM incremental_sync)
SELECT *, true AS refreshed FROM {{metrics/daily_summary}} WHERE stat_date BETWEEN '2025-02-01' AND '2025-03-03'
UNION ALL
SELECT *, false FROM daily_summary WHERE stat_date NOT BETWEEN '2025-02-01' AND '2025-03-03'

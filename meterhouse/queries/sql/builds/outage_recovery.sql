-- A log that was converted keeps its first form, and any other takes that of its reload.
-- uses: raw/time_range_reload, shared/logs
WITH fates AS (
    SELECT id AS log_id,
        CASE WHEN outcome = 'inserted' THEN 'restored' WHEN id IN (SELECT id FROM logs) THEN 'kept' ELSE 'corrected' END AS fate
    FROM time_range_reload WHERE outcome <> 'kept'
),
ods_logs AS (
    SELECT DISTINCT * FROM main.ods_logs SEMI JOIN logs USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (outcome) FROM time_range_reload ANTI JOIN logs USING (id)
),
days AS (
    SELECT log_date, count(*) AS log_count, count(*) FILTER (fate = 'restored') AS restored_count,
        count(*) FILTER (fate = 'corrected') AS corrected_count, count(*) FILTER (fate = 'kept') AS kept_count
    FROM {{detail/cleaned_logs}} LEFT JOIN fates USING (log_id) GROUP BY ALL
)
SELECT days.*, total_users, active_users, new_users, paying_users, total_calls, total_quota, total_revenue, new_revenue
FROM days LEFT JOIN {{metrics/daily_summary}} ON stat_date = log_date
UNION ALL BY NAME
SELECT count(*) AS log_count FROM {{detail/rejected_logs}} HAVING count(*) > 0

SELECT make_timestamp(created_at * 1000000)::DATE AS utc_date, count(DISTINCT id) AS log_count
FROM ods_logs GROUP BY ALL ORDER BY utc_date DESC NULLS LAST LIMIT 10

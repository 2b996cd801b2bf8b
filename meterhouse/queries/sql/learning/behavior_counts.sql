-- The columns of behavior_clusters that are not learned.
-- uses: shared/logs
SELECT user_id,
    count(*) FILTER (type = 2) AS call_count,
    count(DISTINCT day) FILTER (type = 2) AS active_days,
    count(DISTINCT model_name) FILTER (type = 2) AS model_count,
    count(*) FILTER (type = 1) AS topup_count
FROM logs GROUP BY user_id

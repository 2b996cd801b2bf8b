-- uses: shared/calls
SELECT i.id AS user_id, i.sync_date, previous_date, counter_quota, counter_calls,
    coalesce(sum(c.quota), 0)::BIGINT AS logged_quota, count(c.id) AS logged_calls,
    CASE WHEN counter_quota + counter_calls IS NULL THEN 'unknown'
        WHEN [counter_quota, counter_calls] = [logged_quota, logged_calls] THEN 'match' ELSE 'mismatch' END AS verdict
FROM (
    SELECT id, sync_date, sync_time, lag(sync_date) OVER w AS previous_date, lag(sync_time) OVER w AS previous_time,
        used_quota - lag(used_quota) OVER w AS counter_quota, request_count::BIGINT - lag(request_count) OVER w AS counter_calls
    FROM (SELECT DISTINCT * FROM ods_users)
    WINDOW w AS (PARTITION BY id ORDER BY sync_date)
) i LEFT JOIN calls c ON c.user_id = i.id AND created_at > epoch(previous_time) AND created_at <= epoch(i.sync_time)
WHERE previous_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5

-- The lifetime facts of each user with any log.
-- uses: shared/logs, aggregates/first_touch
SELECT *,
    CASE WHEN paid = 0 THEN '0_未付费' WHEN paid < 10 THEN '1_轻度' WHEN paid < 100 THEN '2_中度' ELSE '3_重度' END AS segment
FROM (
    SELECT user_id,
        min(day) AS signup_day,
        max(day) FILTER (type = 2) AS last_use_date,
        count(*) FILTER (type = 2) AS call_count,
        count(*) FILTER (type = 1) AS topup_count,
        sum(if(type = 2, quota, 0))::BIGINT AS charged,
        coalesce(sum(amount), 0)::DECIMAL(28, 6) AS paid
    FROM logs GROUP BY user_id
) LEFT JOIN first_touch USING (user_id)

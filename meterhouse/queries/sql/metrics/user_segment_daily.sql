-- uses: aggregates/user_daily, shared/topups, shared/people
SELECT stat_date, segment, count(*) AS user_count, sum(u.call_count)::BIGINT AS total_calls,
    round(avg(u.call_count)::DECIMAL(30, 9), 2)::DOUBLE AS avg_calls_per_user,
    sum(total_quota)::BIGINT AS total_quota,
    coalesce(sum(paid_that_day), 0)::DECIMAL(28, 6) AS total_revenue
FROM user_daily u
JOIN people USING (user_id)
LEFT JOIN (SELECT user_id, day AS stat_date, sum(amount) AS paid_that_day FROM topups GROUP BY ALL) USING (user_id, stat_date)
GROUP BY ALL

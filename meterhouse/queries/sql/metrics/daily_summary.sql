-- uses: shared/calls, shared/topups, shared/people
SELECT *,
    round((new_revenue / active_users)::DECIMAL(30, 9), 2)::DOUBLE AS arpu,
    round((new_revenue / nullif(paying_users, 0))::DECIMAL(30, 9), 2)::DOUBLE AS arppu,
    round((100 * paying_users / active_users)::DECIMAL(30, 9), 2)::DOUBLE AS conversion_rate,
    round((100 * active_users / nullif(new_users, 0))::DECIMAL(30, 9), 2)::DOUBLE AS activation_rate
FROM (
    SELECT d AS stat_date,
        (SELECT count(*) FROM people) AS total_users,
        active_users,
        (SELECT count(*) FROM people WHERE first_use_date = d) AS new_users,
        (SELECT count(DISTINCT user_id) FROM topups WHERE day = d) AS paying_users,
        total_calls, total_quota, total_tokens,
        (SELECT coalesce(sum(amount), 0) FROM topups WHERE day <= d)::DECIMAL(28, 6) AS total_revenue,
        (SELECT coalesce(sum(amount), 0) FROM topups WHERE day = d)::DECIMAL(28, 6) AS new_revenue
    FROM (
        SELECT day AS d, count(DISTINCT user_id) AS active_users, count(*) AS total_calls,
            sum(quota)::BIGINT AS total_quota, sum(tokens)::BIGINT AS total_tokens
        FROM calls GROUP BY day
    )
)

-- Each stage is a set of users, and the figures are the sizes of those sets and their intersections.
-- uses: shared/calls, shared/topups, shared/people
WITH sets AS (
    SELECT d,
        ARRAY(SELECT DISTINCT user_id FROM calls WHERE day <= d) AS ever_called,
        ARRAY(SELECT DISTINCT user_id FROM calls WHERE day = d) AS called,
        ARRAY(SELECT DISTINCT user_id FROM calls WHERE day = d - 7) AS called_week_ago,
        ARRAY(SELECT DISTINCT user_id FROM topups WHERE day <= d) AS ever_paid,
        ARRAY(SELECT DISTINCT user_id FROM topups WHERE day = d) AS paid,
        ARRAY(SELECT user_id FROM people WHERE topup_count > 1) AS paid_twice,
        ARRAY(SELECT user_id FROM people WHERE signup_day = d) AS signed_up,
        ARRAY(SELECT user_id FROM people WHERE signup_day = d - 3) AS signed_up_before
    FROM (SELECT DISTINCT day AS d FROM calls)
)
SELECT d AS stat_date,
    len(ever_called) AS registered_users,
    len(called) AS active_users,
    len(list_intersect(called, called_week_ago)) AS retained_7d_users,
    len(ever_paid) AS paying_users,
    len(list_intersect(ever_called, paid_twice)) AS repurchase_users,
    len(signed_up) AS new_users,
    len(list_intersect(called, signed_up)) AS activated_new_users,
    round((100 * activated_new_users / nullif(new_users, 0))::DECIMAL(30, 9), 2)::DOUBLE AS activation_rate,
    round((100 * retained_7d_users / nullif(len(called_week_ago), 0))::DECIMAL(30, 9), 2)::DOUBLE AS retention_rate,
    round((100 * len(list_intersect(called, signed_up_before)) / nullif(len(signed_up_before), 0))::DECIMAL(30, 9), 2)::DOUBLE
        AS d3_retention_rate,
    round((100 * len(paid) / active_users)::DECIMAL(30, 9), 2)::DOUBLE AS conversion_rate,
    round((100 * repurchase_users / nullif(paying_users, 0))::DECIMAL(30, 9), 2)::DOUBLE AS repurchase_rate
FROM sets

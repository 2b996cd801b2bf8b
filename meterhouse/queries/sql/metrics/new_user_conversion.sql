-- uses: shared/people, shared/topups
SELECT first_use_date AS cohort_date,
    count(DISTINCT user_id) AS new_users,
    count(DISTINCT user_id) FILTER (day = first_use_date) AS d0_paying_users,
    count(DISTINCT user_id) FILTER (day <= first_use_date + 3) AS d3_paying_users,
    count(DISTINCT user_id) FILTER (day <= first_use_date + 7) AS d7_paying_users,
    count(DISTINCT user_id) FILTER (day <= first_use_date + 30) AS d30_paying_users,
    round((100 * d0_paying_users / new_users)::DECIMAL(30, 9), 2)::DOUBLE AS d0_conversion_rate,
    round((100 * d3_paying_users / new_users)::DECIMAL(30, 9), 2)::DOUBLE AS d3_conversion_rate,
    round((100 * d7_paying_users / new_users)::DECIMAL(30, 9), 2)::DOUBLE AS d7_conversion_rate,
    round((100 * d30_paying_users / new_users)::DECIMAL(30, 9), 2)::DOUBLE AS d30_conversion_rate
FROM people LEFT JOIN topups USING (user_id) WHERE call_count > 0 GROUP BY first_use_date

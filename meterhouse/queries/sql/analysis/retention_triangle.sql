-- uses: shared/people, shared/logs, shared/calls
SELECT *, round((100 * active_users / cohort_size)::DECIMAL(30, 9), 2)::DOUBLE AS retention_rate
FROM (
    SELECT cohort_date, day_offset, cohort_size,
        (SELECT count(DISTINCT user_id) FROM calls JOIN people USING (user_id)
            WHERE signup_day = cohort_date AND day = cohort_date + day_offset) AS active_users
    FROM (
        SELECT signup_day AS cohort_date, count(*) AS cohort_size,
            unnest(generate_series(0, (SELECT max(day) FROM logs) - signup_day))::INT AS day_offset
        FROM people GROUP BY signup_day
    )
)

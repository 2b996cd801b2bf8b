-- uses: shared/calls, shared/people
SELECT day AS stat_date,
    count(*) AS total_registered,
    count(*) FILTER (first_use_date <= day) AS total_activated,
    total_registered - total_activated AS inactive_pool,
    round((100 * total_activated / total_registered)::DECIMAL(30, 9), 2)::DOUBLE AS overall_activation_rate
FROM (SELECT DISTINCT day FROM calls ORDER BY day DESC LIMIT 30) JOIN people ON signup_day <= day
GROUP BY day

-- uses: shared/people
SELECT first_use_date AS stat_date, coalesce(first_model, 'Unknown') AS first_model,
    count(*) AS new_user_count, count(*) FILTER (paid > 0) AS paying_user_count,
    sum(paid)::DECIMAL(28, 6) AS total_revenue,
    round(avg(if(paid > 0, 100, 0))::DECIMAL(30, 9), 2)::DOUBLE AS conversion_rate,
    round(avg(nullif(paid, 0))::DECIMAL(30, 9), 2)::DOUBLE AS arppu
FROM people WHERE call_count > 0 GROUP BY 1, 2

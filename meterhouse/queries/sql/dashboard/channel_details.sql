-- uses: shared/people
SELECT (row_number() OVER (ORDER BY new_users DESC, channel))::INT AS "position", *
FROM (
    SELECT coalesce(first_model, 'Unknown') AS channel, count(*) AS new_users, count(*) FILTER (paid > 0) AS paying_users,
        sum(paid)::DECIMAL(28, 6) AS revenue,
        round(avg(if(paid > 0, 100, 0))::DECIMAL(30, 9), 2)::DOUBLE AS conversion_rate,
        round(avg(nullif(paid, 0))::DECIMAL(30, 9), 2)::DOUBLE AS arppu
    FROM people WHERE call_count > 0 GROUP BY 1
)

-- uses: shared/people
SELECT "position", call_range, count(*) AS user_count, count(*) FILTER (paid > 0) AS paying_user_count,
    round(avg(if(paid > 0, 100, 0))::DECIMAL(30, 9), 2)::DOUBLE AS conversion_rate,
    round(avg(paid)::DECIMAL(30, 9), 2)::DOUBLE AS avg_revenue_per_user
FROM people ASOF JOIN (
    VALUES (1, '<5次', 0), (2, '5-15次', 5), (3, '15-50次', 15), (4, '50-100次', 50), (5, '>100次', 100)
) ranges("position", call_range, lowest) ON call_count >= lowest
GROUP BY ALL

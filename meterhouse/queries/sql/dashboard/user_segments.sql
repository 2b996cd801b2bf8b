-- uses: shared/people
SELECT segment AS user_segment, count(*) AS user_count, sum(call_count)::BIGINT AS total_calls,
    sum(paid)::DECIMAL(28, 6) AS total_revenue
FROM people GROUP BY segment

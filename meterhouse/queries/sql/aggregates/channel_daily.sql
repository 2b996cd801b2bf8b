-- uses: shared/calls
SELECT day AS stat_date, channel AS channel_id, max(channel_name) AS channel_name, count(*) AS call_count,
    count(DISTINCT user_id) AS user_count, sum(quota)::BIGINT AS total_quota,
    round(avg(use_time)::DECIMAL(30, 9), 2)::DOUBLE AS avg_response_time
FROM calls WHERE channel IS NOT NULL GROUP BY ALL

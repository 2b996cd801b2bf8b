-- uses: shared/calls
SELECT day AS stat_date, model_name, count(*) AS call_count, count(DISTINCT user_id) AS user_count,
    sum(quota)::BIGINT AS total_quota, sum(tokens)::BIGINT AS total_tokens,
    round(avg(tokens)::DECIMAL(30, 9), 2)::DOUBLE AS avg_tokens_per_call,
    round(avg(use_time)::DECIMAL(30, 9), 2)::DOUBLE AS avg_use_time
FROM calls WHERE model_name IS NOT NULL GROUP BY ALL

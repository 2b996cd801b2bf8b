-- uses: shared/calls
SELECT day AS stat_date, user_id, count(*) AS call_count, sum(quota)::BIGINT AS total_quota,
    coalesce(sum(prompt_tokens), 0)::BIGINT AS total_prompt_tokens,
    coalesce(sum(completion_tokens), 0)::BIGINT AS total_completion_tokens,
    sum(tokens)::BIGINT AS total_tokens, sum(use_time)::BIGINT AS total_use_time,
    count(DISTINCT model_name) AS model_count, count(DISTINCT channel) AS channel_count
FROM calls GROUP BY ALL

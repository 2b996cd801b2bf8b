-- uses: detail/cleaned_logs, detail/clean_model_names
SELECT log_year, log_month, clean_name, coalesce(billing_source, '') AS billing_source,
    count(*) AS call_count, count(*) FILTER (cache_tokens > 0) AS cached_calls,
    coalesce(sum(quota), 0)::BIGINT AS total_quota,
    sum(prompt_tokens)::BIGINT AS total_prompt_tokens,
    coalesce(sum(cache_tokens), 0)::BIGINT AS total_cache_tokens,
    round((100 * total_cache_tokens / nullif(total_prompt_tokens, 0))::DECIMAL(30, 9), 2)::DOUBLE AS cache_rate
FROM cleaned_logs l JOIN clean_model_names n ON n.model_name = coalesce(l.model_name, '')
WHERE log_type = 2 GROUP BY 1, 2, 3, 4

-- uses: shared/logs, detail/masked_identities, detail/billing_details, detail/local_times
SELECT log_id, user_id, log_date, log_datetime, type AS log_type, username_masked, ip_masked, request_id_masked,
    token_id, token_name, model_name, channel AS channel_id, channel_name, group_name, quota,
    coalesce(prompt_tokens, 0) AS prompt_tokens, coalesce(completion_tokens, 0) AS completion_tokens,
    tokens AS total_tokens, use_time, is_stream, amount AS topup_amount,
    billing_source, cache_tokens, cache_ratio, model_ratio, group_ratio,
    log_hour, log_weekday, log_week, log_month, log_year
FROM masked_identities JOIN billing_details USING (log_id) JOIN local_times USING (log_id) JOIN logs ON id = log_id

-- uses: detail/cleaned_logs
SELECT log_id, log_datetime, log_type, username_masked, token_name, model_name, channel_name, quota, is_stream, topup_amount
FROM cleaned_logs

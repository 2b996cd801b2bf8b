-- uses: detail/cleaned_logs
SELECT user_id, row_number() OVER so_far AS entry_no,
    log_id, log_datetime, log_type, token_id, model_name, ip_masked, quota, topup_amount,
    count(*) FILTER (log_type = 2) OVER so_far AS calls_to_date,
    coalesce(sum(quota) FILTER (log_type = 2) OVER so_far, 0)::BIGINT AS quota_to_date,
    coalesce(sum(topup_amount) OVER so_far, 0)::DECIMAL(28, 6) AS paid_to_date
FROM cleaned_logs
WINDOW so_far AS (PARTITION BY user_id ORDER BY log_datetime, log_id)

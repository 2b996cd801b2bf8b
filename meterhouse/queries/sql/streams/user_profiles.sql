-- uses: aggregates/user_lifecycle
SELECT user_id, first_use_date, first_model, first_channel_id, last_use_date, total_call_count, topup_count,
    total_topup_amount, user_segment
FROM user_lifecycle

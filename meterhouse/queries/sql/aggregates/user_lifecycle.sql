-- uses: shared/people
SELECT user_id, first_use_date, first_model, first_channel_id, last_use_date,
    call_count AS total_call_count, charged AS total_quota, paid AS total_topup_amount, topup_count,
    (DATE '2025-02-28' - first_use_date)::INT AS days_since_first,
    (DATE '2025-02-28' - last_use_date)::INT AS days_since_last,
    if(last_use_date >= DATE '2025-02-21', 1, 0) AS is_active_7d,
    if(last_use_date >= DATE '2025-01-29', 1, 0) AS is_active_30d,
    segment AS user_segment
FROM people

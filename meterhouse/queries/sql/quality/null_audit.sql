-- uses: shared/raw_logs
SELECT count(*) AS total,
    total - count(user_id) AS null_user_id,
    total - count(created_at) AS null_created_at,
    total - count(type) AS null_type,
    total - count(nullif(content, '')) AS empty_content,
    round((100 * null_user_id / nullif(total, 0))::DECIMAL(30, 9), 2)::DOUBLE AS null_user_id_pct,
    round((100 * empty_content / nullif(total, 0))::DECIMAL(30, 9), 2)::DOUBLE AS empty_content_pct
FROM raw_logs

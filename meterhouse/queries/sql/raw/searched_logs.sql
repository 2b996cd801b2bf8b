-- uses: shared/raw_logs
SELECT request, id, user_id, token_id, created_at, type, model_name, quota
FROM (
    SELECT 'model_window' AS request, * FROM raw_logs
    WHERE created_at BETWEEN 1738339200 AND 1739980800 AND model_name = 'velmora-3' AND type = 2
    UNION ALL
    SELECT 'topups', * FROM raw_logs WHERE type = 1
    UNION ALL
    SELECT 'latest_token', * FROM raw_logs
    SEMI JOIN (FROM raw_logs WHERE user_id > 0 AND token_id > 0 ORDER BY id DESC LIMIT 1) USING (user_id, token_id)
)

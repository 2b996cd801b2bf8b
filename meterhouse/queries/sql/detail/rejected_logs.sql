SELECT DISTINCT id AS log_id, user_id, type AS log_type, created_at,
    concat_ws(',',
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN type IS NULL THEN 'type' END,
        CASE WHEN created_at IS NULL THEN 'created_at'
            WHEN created_at NOT BETWEEN -9223371950454 AND 9223371950454 THEN 'representable_time' END
    ) AS lacks,
    sync_date
FROM ods_logs WHERE lacks <> ''

-- Each table as it is defined, over the raw logs as a full sync leaves them.
-- uses: raw/full_sync
WITH ods_logs AS (SELECT * EXCLUDE (is_new) FROM full_sync),
stored AS (
    SELECT 'detail' AS kind, log_date AS stat_date, 0 AS calls FROM {{detail/cleaned_logs}}
    UNION ALL SELECT 'user', stat_date, call_count FROM {{aggregates/user_daily}}
    UNION ALL SELECT 'model', stat_date, call_count FROM {{aggregates/model_daily}}
    UNION ALL SELECT 'channel', stat_date, call_count FROM {{aggregates/channel_daily}}
),
sizes AS (
    SELECT stat_date, count(*) FILTER (kind = 'detail') AS detail_logs,
        count(*) FILTER (kind = 'user') AS user_rows, sum(if(kind = 'user', calls, 0))::BIGINT AS user_calls,
        count(*) FILTER (kind = 'model') AS model_rows, sum(if(kind = 'model', calls, 0))::BIGINT AS model_calls,
        count(*) FILTER (kind = 'channel') AS channel_rows, sum(if(kind = 'channel', calls, 0))::BIGINT AS channel_calls
    FROM stored GROUP BY stat_date
)
SELECT * EXCLUDE (arpu, arppu, conversion_rate, activation_rate) FROM sizes JOIN {{metrics/daily_summary}} USING (stat_date)

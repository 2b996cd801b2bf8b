-- The later layers as they are defined, over the raw tables as a full sync leaves them.
-- uses: raw/full_sync, raw/user_snapshots, raw/channel_snapshots
WITH ods_logs AS (SELECT * EXCLUDE (is_new) FROM full_sync), ods_users AS (FROM user_snapshots)
SELECT * EXCLUDE (total_calls) FROM {{builds/aggregate_layer}}
UNION ALL SELECT * EXCLUDE (user_total) FROM {{builds/metric_layer}}
UNION ALL SELECT 'dwd_logs', count(*), min(log_date), max(log_date) FROM {{detail/cleaned_logs}}
UNION ALL SELECT 'dwd_users', count(*), min(first_use_date), max(first_use_date) FROM {{detail/current_users}}
UNION ALL SELECT 'ods_logs', count(*), min(sync_date), max(sync_date) FROM ods_logs
UNION ALL SELECT 'ods_users', count(*), min(sync_date), max(sync_date) FROM ods_users
UNION ALL SELECT 'ods_channels', count(*), min(sync_date), max(sync_date) FROM channel_snapshots

-- uses: shared/raw_logs
SELECT count(*) AS log_count, min(id) AS min_id, max(id) AS max_id, min(local_time) AS min_time, max(local_time) AS max_time,
    (SELECT count(DISTINCT id) FROM ods_users) AS user_count,
    (SELECT count(DISTINCT id) FROM ods_channels) AS channel_count
FROM raw_logs

-- uses: shared/raw_logs
SELECT type, if(type BETWEEN 1 AND 5, ['充值', '消费', '管理', '错误', '系统'][type], '类型' || type) AS type_name,
    count(*) AS log_count, min(id) AS min_id, max(id) AS max_id,
    min(created_at) AS min_created_at, max(created_at) AS max_created_at, max(sync_time) AS last_sync_time
FROM raw_logs GROUP BY type

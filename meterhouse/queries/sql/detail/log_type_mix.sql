-- uses: shared/logs
SELECT type AS log_type,
    if(type BETWEEN 1 AND 5, ['充值', '消费', '管理', '错误', '系统'][type], '未知') AS type_name,
    count(*) AS log_count,
    round((100 * count(*) / (SELECT count(*) FROM logs))::DECIMAL(30, 9), 2)::DOUBLE AS pct,
    min(day) AS min_date, max(day) AS max_date
FROM logs GROUP BY type

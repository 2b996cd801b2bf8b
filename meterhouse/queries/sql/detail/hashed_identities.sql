SELECT DISTINCT id AS log_id,
    md5(nullif(username, ''))[:8] AS username_hash,
    md5(nullif(ip, ''))[:8] AS ip_hash,
    md5(nullif(request_id, ''))[:8] AS request_id_hash
FROM ods_logs

SELECT DISTINCT id AS log_id,
    'user_' || user_id AS username_masked,
    regexp_replace(nullif(ip, ''), '^([^.]*\.[^.]*)\.[^.]*\.[^.]*$', '\1.*.*') AS ip_masked,
    request_id[:8] || regexp_replace(request_id[9:], '.', '*', 'gs') AS request_id_masked
FROM ods_logs

SELECT id AS log_id,
    if(json_type(j, '$.billing_source') = 'VARCHAR', j->>'$.billing_source', NULL) AS billing_source,
    if(json_type(j, '$.cache_tokens') LIKE '%BIGINT', j->>'$.cache_tokens', NULL)::BIGINT AS cache_tokens,
    try_cast((j->'$.cache_ratio')::VARCHAR AS DOUBLE) AS cache_ratio,
    try_cast((j->'$.model_ratio')::VARCHAR AS DOUBLE) AS model_ratio,
    try_cast((j->'$.group_ratio')::VARCHAR AS DOUBLE) AS group_ratio
FROM (SELECT DISTINCT id, if(json_valid(other), other, NULL) AS j FROM ods_logs)

-- uses: shared/items
SELECT id,
    num['user_id'] AS user_id,
    num['created_at'] AS created_at,
    num['type']::INT AS type,
    if('content' IN fields, txt['content'], '') AS content,
    if('username' IN fields, txt['username'], '') AS username,
    if('token_name' IN fields, txt['token_name'], '') AS token_name,
    if('model_name' IN fields, txt['model_name'], '') AS model_name,
    if('quota' IN fields, num['quota'], 0) AS quota,
    if('prompt_tokens' IN fields, num['prompt_tokens'], 0)::INT AS prompt_tokens,
    if('completion_tokens' IN fields, num['completion_tokens'], 0)::INT AS completion_tokens,
    if('use_time' IN fields, num['use_time'], 0)::INT AS use_time,
    coalesce((item->'is_stream') = 'true' OR num['is_stream'] <> 0, false) AS is_stream,
    if('channel' IN fields, num['channel'], 0) AS channel,
    if('channel_name' IN fields, txt['channel_name'], '') AS channel_name,
    if('token_id' IN fields, num['token_id'], 0) AS token_id,
    if('group' IN fields, txt['group'], '') AS group_name,
    if('ip' IN fields, txt['ip'], '') AS ip,
    if('request_id' IN fields, txt['request_id'], '') AS request_id,
    if('other' IN fields, txt['other'], '') AS other,
    fetched_at AS sync_time,
    fetched_at::DATE AS sync_date
FROM items WHERE kind = 'log' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_id, place) = 1

-- Every fetched page with its parsed answer, null if malformed, and its list of items.
SELECT *,
    CASE WHEN (answer->'error') = 'true' THEN NULL
        WHEN json_type(answer, '$.data.items') = 'ARRAY' THEN answer->'$.data.items[*]'
        WHEN kind <> 'log' THEN NULL
        WHEN json_array_length(answer, '$.data') > 0 THEN answer->'$.data[*]'
        ELSE answer->'$.logs[*]'
    END AS items
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS answer
    FROM (
        SELECT 'log' AS kind, * FROM log_pages
        UNION ALL BY NAME SELECT 'user' AS kind, * FROM user_pages
        UNION ALL BY NAME SELECT 'channel' AS kind, * FROM channel_pages
        UNION ALL BY NAME SELECT 'lookup' AS kind, * FROM lookup_pages
    )
)

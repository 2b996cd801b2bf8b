-- uses: shared/calls
SELECT model_name,
    regexp_replace(regexp_replace(model_name, '^\([^)]+\)', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS clean_name,
    call_count,
    (sum(call_count) OVER (PARTITION BY clean_name))::BIGINT AS clean_call_count
FROM (SELECT coalesce(model_name, '') AS model_name, count(*) AS call_count FROM calls GROUP BY 1)

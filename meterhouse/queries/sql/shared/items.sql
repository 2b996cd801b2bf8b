-- Every item of every page. `txt` and `num` hold its fields that are strings and integers.
-- uses: shared/opened_pages
SELECT *,
    json_keys(item) AS fields,
    map(fields, [if(json_type(item->f) = 'VARCHAR', item->>f, NULL) FOR f IN fields]) AS txt,
    map(fields, [if(json_type(item->f) LIKE '%BIGINT', try_cast(item->>f AS BIGINT), NULL) FOR f IN fields]) AS num,
    num['id'] AS id
FROM (
    SELECT kind, endpoint, page_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM opened_pages
)

-- uses: shared/opened_pages, shared/items
SELECT page_id,
    CASE WHEN answer IS NULL THEN 'malformed' WHEN (answer->'error') = 'true' THEN 'error'
        WHEN len(items) > 0 THEN 'ok' ELSE 'empty' END AS status,
    if(status = 'error', answer->>'status_code', NULL)::INT AS status_code,
    if(status IN ('ok', 'empty'), answer->>'$.data.total', NULL)::BIGINT AS source_total,
    coalesce(listed, 0) AS item_count,
    coalesce(listed - identified, 0) AS rejected_count,
    min_id, max_id, min_created_at, max_created_at
FROM opened_pages LEFT JOIN (
    SELECT kind, page_id, count(*) AS listed, count(id) AS identified, min(id) AS min_id, max(id) AS max_id,
        min(num['created_at']) FILTER (id IS NOT NULL) AS min_created_at,
        max(num['created_at']) FILTER (id IS NOT NULL) AS max_created_at
    FROM items GROUP BY ALL
) USING (kind, page_id)
WHERE kind = 'log'

-- uses: shared/raw_logs, shared/items
SELECT *, missing_ids = 0 AS ids_ok, source_max_id IS NOT NULL AND newest_missing = 0 AS source_ok, ids_ok AND source_ok AS passed
FROM (
    SELECT count(*) AS log_count, min(id) AS min_id, max(id) AS max_id,
        min(created_at) AS min_created_at, max(created_at) AS max_created_at,
        coalesce(max_id - min_id + 1, 0) AS expected_count, expected_count - log_count AS missing_ids
    FROM raw_logs
) POSITIONAL JOIN (
    SELECT max(id) AS source_max_id, max(num['created_at']) AS source_max_created_at,
        count(DISTINCT id) FILTER (recency <= 100 AND id NOT IN (SELECT id FROM ods_logs)) AS newest_missing
    FROM (SELECT *, dense_rank() OVER (ORDER BY id DESC) AS recency FROM items WHERE kind = 'log' AND id IS NOT NULL)
)

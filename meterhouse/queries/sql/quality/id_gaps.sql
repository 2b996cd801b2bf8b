SELECT id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - id - 1 AS missing_count
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM ods_logs)
WHERE next_id > id + 1

-- Every known id is a stretch of its own, and so is the room between two; neighbours with one remedy are then merged.
-- uses: raw/fetched_logs, raw/incremental_sync
WITH store AS (SELECT id, created_at FROM ods_logs UNION SELECT id, created_at FROM incremental_sync),
known AS (
    SELECT id, ['stored', 'sweep', 'reload'][min(holder)] AS remedy, lead(id) OVER (ORDER BY id) AS next_id
    FROM (SELECT id, 1 AS holder FROM store UNION ALL SELECT id, 2 FROM fetched_logs UNION ALL SELECT id, 3 FROM log_refetch)
    GROUP BY id
),
runs AS (
    SELECT min(id) AS first_id, max(id) AS last_id, remedy
    FROM (SELECT *, id::HUGEINT - row_number() OVER (PARTITION BY remedy ORDER BY id) AS run FROM known)
    WHERE remedy <> 'stored' GROUP BY remedy, run
    UNION ALL
    SELECT id + 1, next_id - 1, 'fetch' FROM known WHERE next_id - 1 > id
),
timed AS (FROM store WHERE created_at IS NOT NULL)
SELECT first_id, last_id, last_id - first_id + 1 AS missing_count, remedy,
    below.created_at AS created_before, above.created_at AS created_after
FROM runs ASOF LEFT JOIN timed below ON first_id > below.id ASOF LEFT JOIN timed above ON last_id < above.id

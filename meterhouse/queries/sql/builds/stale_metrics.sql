-- The last 30 days were stored with the appended logs, the others without them.
-- uses: raw/incremental_sync, shared/metric_rows
WITH ods_logs AS (FROM main.ods_logs UNION ALL FROM incremental_sync),
truth AS (FROM {{shared/metric_rows}}),
stored AS (
    FROM truth WHERE stat_date BETWEEN '2025-02-01' AND '2025-03-03'
    UNION ALL
    FROM metric_rows WHERE stat_date NOT BETWEEN '2025-02-01' AND '2025-03-03'
)
SELECT table_name, stat_date,
    count(*) FILTER (stored.content = truth.content) AS equal_rows,
    count(*) FILTER (stored.content <> truth.content) AS changed_rows,
    count(*) FILTER (stored.content IS NULL) AS missing_rows,
    count(*) FILTER (truth.content IS NULL) AS surplus_rows,
    equal_rows < count(*) AS restated
FROM stored FULL JOIN truth USING (table_name, stat_date, subkey)
GROUP BY table_name, stat_date

WITH reloaded AS (
    SELECT *, sync_time::DATE AS sync_date FROM log_refetch
    WHERE make_timestamp((created_at + 8 * 3600) * 1000000) BETWEEN '2025-02-18 15:00:00' AND '2025-02-20 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_time DESC) = 1
)
SELECT DISTINCT *, 'kept' AS outcome FROM ods_logs ANTI JOIN reloaded USING (id)
UNION ALL BY NAME
SELECT *, if(id IN (SELECT id FROM ods_logs), 'replaced', 'inserted') AS outcome FROM reloaded

-- uses: shared/raw_logs
WITH that_day AS (SELECT id FROM raw_logs WHERE day = '2025-02-18'),
reloaded AS (
    SELECT *, sync_time::DATE AS sync_date FROM log_refetch
    WHERE id BETWEEN (SELECT min(id) FROM that_day) AND (SELECT max(id) FROM that_day)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sync_time DESC) = 1
)
SELECT DISTINCT *, 'kept' AS outcome FROM ods_logs ANTI JOIN reloaded USING (id)
UNION ALL BY NAME
SELECT *, if(id IN (SELECT id FROM ods_logs), 'replaced', 'inserted') AS outcome FROM reloaded

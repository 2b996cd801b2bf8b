-- A run is named by the last earlier snapshot in which the user's attributes were different.
SELECT id AS user_id, (row_number() OVER w)::INT AS version, role, status, group_name, valid_from,
    lead(valid_from) OVER w AS valid_to, last_seen, last_seen = max(last_seen) OVER () AS is_current
FROM (
    SELECT id, role, status, group_name, last_different, min(sync_date) AS valid_from, max(sync_date) AS last_seen
    FROM (
        SELECT *, (
            SELECT max(e.sync_date) FROM ods_users e
            WHERE e.id = u.id AND e.sync_date < u.sync_date
                AND (e.role, e.status, e.group_name) IS DISTINCT FROM (u.role, u.status, u.group_name)
        ) AS last_different
        FROM ods_users u
    ) GROUP BY ALL
)
WINDOW w AS (PARTITION BY id ORDER BY valid_from)

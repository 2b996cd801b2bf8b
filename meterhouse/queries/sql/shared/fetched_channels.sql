-- The last copy of each channel that was fetched on each day.
-- uses: shared/items
SELECT id,
    if('name' IN fields, txt['name'], '') AS name,
    num['type']::INT AS type,
    num['status']::INT AS status,
    if('group' IN fields, txt['group'], '') AS group_name,
    if('weight' IN fields, num['weight'], 0)::INT AS weight,
    if('priority' IN fields, num['priority'], 0)::INT AS priority,
    if('balance' IN fields, num['balance'], 0) AS balance,
    if('balance_updated_time' IN fields, num['balance_updated_time'], 0) AS balance_updated_time,
    CASE WHEN json_type(item->'models') IN ('ARRAY', 'OBJECT') THEN json(item->'models')::VARCHAR
        WHEN 'models' IN fields THEN txt['models'] ELSE '' END AS models,
    fetched_at AS sync_time,
    fetched_at::DATE AS sync_date
FROM items WHERE kind = 'channel' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, sync_date ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1

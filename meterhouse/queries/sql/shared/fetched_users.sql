-- The last copy of each account that was fetched on each day.
-- uses: shared/items
SELECT id,
    if('username' IN fields, txt['username'], '') AS username,
    if('display_name' IN fields, txt['display_name'], '') AS display_name,
    num['role']::INT AS role,
    num['status']::INT AS status,
    if('email' IN fields, txt['email'], '') AS email,
    if('quota' IN fields, num['quota'], 0) AS quota,
    if('used_quota' IN fields, num['used_quota'], 0) AS used_quota,
    if('request_count' IN fields, num['request_count'], 0)::INT AS request_count,
    if('group' IN fields, txt['group'], '') AS group_name,
    if('aff_code' IN fields, txt['aff_code'], '') AS aff_code,
    if('aff_count' IN fields, num['aff_count'], 0)::INT AS aff_count,
    num['inviter_id'] AS inviter_id,
    fetched_at AS sync_time,
    fetched_at::DATE AS sync_date
FROM items WHERE kind = 'user' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, sync_date ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1

-- uses: shared/items
SELECT endpoint, id, if('name' IN fields, txt['name'], '') AS name, num['user_id'] AS user_id, fetched_at::DATE AS sync_date
FROM items WHERE kind = 'lookup' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1

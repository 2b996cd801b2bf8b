-- uses: shared/topups, shared/calls
SELECT user_id, t.id AS first_topup_id,
    count(c.id) FILTER ([c.created_at, c.id] < [t.created_at, t.id]) AS calls_before,
    coalesce(sum(c.quota) FILTER ([c.created_at, c.id] < [t.created_at, t.id]), 0)::BIGINT AS quota_before,
    count(DISTINCT c.model_name) FILTER ([c.created_at, c.id] < [t.created_at, t.id]) AS models_before,
    max(t.created_at - c.created_at) AS seconds_to_topup
FROM (SELECT DISTINCT ON (user_id) * FROM topups ORDER BY user_id, created_at, id) t LEFT JOIN calls c USING (user_id)
GROUP BY ALL

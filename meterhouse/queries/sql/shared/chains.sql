-- Every step up every user's chain of inviters, until it ends or would meet itself.
-- uses: raw/latest_accounts
WITH RECURSIVE links AS (
    SELECT u.id, i.id AS inviter
    FROM latest_accounts u LEFT JOIN latest_accounts i ON i.id = u.inviter_id AND i.id NOT IN (0, u.id)
), steps AS (
    SELECT id AS user_id, id AS reached, inviter, [id] AS path FROM links
    UNION ALL
    SELECT user_id, links.id, links.inviter, list_append(path, links.id)
    FROM steps JOIN links ON links.id = steps.inviter WHERE NOT list_contains(path, links.id)
)
SELECT user_id, reached, len(path) - 1 AS depth, inviter IS NULL AS is_root FROM steps

-- uses: shared/chains
SELECT user_id, max(reached) FILTER (is_root) AS root_id, (max(depth) FILTER (is_root))::INT AS depth,
    NOT bool_or(is_root) AS is_looped
FROM chains GROUP BY user_id

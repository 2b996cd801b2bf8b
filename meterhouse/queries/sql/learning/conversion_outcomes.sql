-- The columns of conversion_scores that are not learned.
-- uses: shared/logs
SELECT user_id, bool_or(type = 1 AND day <= '2025-02-27') AS converted
FROM logs GROUP BY user_id
HAVING bool_or(type = 2 AND day <= '2025-01-28') AND NOT bool_or(type = 1 AND day <= '2025-01-28')

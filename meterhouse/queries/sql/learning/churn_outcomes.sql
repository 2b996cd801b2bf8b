-- The columns of churn_scores that are not learned.
-- uses: shared/calls
SELECT user_id, NOT bool_or(day BETWEEN '2025-02-14' AND '2025-02-27') AS churned
FROM calls GROUP BY user_id HAVING bool_or(day BETWEEN '2025-01-15' AND '2025-02-13')

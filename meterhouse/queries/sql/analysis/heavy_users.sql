-- uses: shared/calls
SELECT user_id, model_name, count(*) AS estimated_calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM calls WHERE model_name IS NOT NULL GROUP BY user_id, model_name
QUALIFY 1000 * estimated_calls >= total_calls

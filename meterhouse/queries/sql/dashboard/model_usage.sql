-- uses: shared/calls
SELECT (row_number() OVER (ORDER BY count(*) DESC, model_name))::INT AS "position", model_name,
    count(*) AS total_calls, count(DISTINCT (day, user_id)) AS total_users
FROM calls WHERE model_name IS NOT NULL GROUP BY model_name QUALIFY "position" <= 10

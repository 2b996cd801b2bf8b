-- uses: shared/calls
SELECT DISTINCT ON (user_id) user_id, day AS first_use_date, model_name AS first_model, channel AS first_channel_id
FROM calls ORDER BY user_id, created_at, id

-- uses: shared/calls
SELECT day AS stat_date, user_id, model_name AS top_model, coalesce(m.n, 0) AS top_model_calls,
    channel AS top_channel_id, coalesce(c.n, 0) AS top_channel_calls
FROM (SELECT DISTINCT day, user_id FROM calls)
LEFT JOIN (
    SELECT day, user_id, model_name, count(*) AS n FROM calls WHERE model_name IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY day, user_id ORDER BY count(*) DESC, model_name) = 1
) m USING (day, user_id)
LEFT JOIN (
    SELECT day, user_id, channel, count(*) AS n FROM calls WHERE channel IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY day, user_id ORDER BY count(*) DESC, channel) = 1
) c USING (day, user_id)

-- uses: dashboard/core_health, dashboard/core_growth, dashboard/daily_trends, dashboard/user_growth
-- uses: dashboard/retention_trends, dashboard/user_segments, dashboard/model_usage, dashboard/latest_activation
-- uses: dashboard/top_channels, dashboard/channel_details, dashboard/latest_funnel, dashboard/recent_cohorts
-- uses: metrics/repurchase_analysis, dashboard/registration_activation
WITH entries(section, entry, object) AS (
    SELECT 'core_metrics', 'health.' || label, to_json(t) FROM core_health t
    UNION ALL SELECT 'core_metrics', 'growth.' || label, to_json(t) FROM core_growth t
    UNION ALL SELECT 'daily_trends', rank() OVER (ORDER BY stat_date), to_json(t) FROM daily_trends t
    UNION ALL SELECT 'user_growth', rank() OVER (ORDER BY stat_date), to_json(t) FROM user_growth t
    UNION ALL SELECT 'retention_trends', rank() OVER (ORDER BY stat_date), to_json(t) FROM retention_trends t
    UNION ALL SELECT 'user_segments', rank() OVER (ORDER BY user_segment), to_json(t) FROM user_segments t
    UNION ALL SELECT 'model_usage', "position", to_json(t) FROM model_usage t
    UNION ALL SELECT 'activation_analysis', rank() OVER (ORDER BY "position"), to_json(t) FROM latest_activation t
    UNION ALL SELECT 'channel_attribution', "position", to_json(t) FROM top_channels t
    UNION ALL SELECT 'channel_details', "position", to_json(t) FROM channel_details t
    UNION ALL SELECT 'funnel', '', to_json(t) FROM latest_funnel t
    UNION ALL SELECT 'new_user_conversion', rank() OVER (ORDER BY cohort_date), to_json(t) FROM recent_cohorts t
    UNION ALL SELECT 'repurchase_analysis', '', to_json(t) FROM repurchase_analysis t
    UNION ALL SELECT 'registration_activation_analysis', rank() OVER (ORDER BY stat_date), to_json(t) FROM registration_activation t
)
SELECT section, entry, field,
    if(json_type(object->field) = 'VARCHAR', object->>field, NULL) AS text_value,
    try_cast((object->field)::VARCHAR AS DOUBLE) AS number_value
FROM (SELECT *, unnest(json_keys(object)) AS field FROM entries)
WHERE field NOT IN ('position', 'label')

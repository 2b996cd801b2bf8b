-- Every row of the five daily metric tables as text, under its key.
-- uses: metrics/daily_summary, metrics/funnel_daily, metrics/user_segment_daily
-- uses: metrics/channel_attribution, metrics/new_user_conversion
SELECT 'ads_daily_summary' AS table_name, stat_date, '' AS subkey, t::VARCHAR AS content FROM daily_summary t
UNION ALL SELECT 'ads_funnel_daily', stat_date, '', t::VARCHAR FROM funnel_daily t
UNION ALL SELECT 'ads_user_segment_daily', stat_date, segment, t::VARCHAR FROM user_segment_daily t
UNION ALL SELECT 'ads_channel_attribution', stat_date, first_model, t::VARCHAR FROM channel_attribution t
UNION ALL SELECT 'ads_new_user_conversion', cohort_date, '', t::VARCHAR FROM new_user_conversion t

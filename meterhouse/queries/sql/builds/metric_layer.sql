-- uses: metrics/daily_summary, metrics/funnel_daily, metrics/user_segment_daily, metrics/activation_analysis
-- uses: metrics/channel_attribution, metrics/new_user_conversion, metrics/repurchase_analysis
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS user_total, min_date, max_date
FROM (
    SELECT 'ads_daily_summary', count(*), sum(active_users), min(stat_date), max(stat_date) FROM daily_summary
    UNION ALL SELECT 'ads_funnel_daily', count(*), sum(new_users), min(stat_date), max(stat_date) FROM funnel_daily
    UNION ALL SELECT 'ads_user_segment_daily', count(*), sum(user_count), min(stat_date), max(stat_date) FROM user_segment_daily
    UNION ALL SELECT 'ads_activation_analysis', count(*), sum(user_count), min(stat_date), max(stat_date) FROM activation_analysis
    UNION ALL SELECT 'ads_channel_attribution', count(*), sum(new_user_count), min(stat_date), max(stat_date) FROM channel_attribution
    UNION ALL SELECT 'ads_new_user_conversion', count(*), sum(new_users), min(cohort_date), max(cohort_date) FROM new_user_conversion
    UNION ALL SELECT 'ads_repurchase_analysis', count(*), sum(total_paying_users), min(stat_date), max(stat_date) FROM repurchase_analysis
) sizes(table_name, row_count, total, min_date, max_date)

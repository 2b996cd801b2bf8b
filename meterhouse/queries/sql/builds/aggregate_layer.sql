-- uses: aggregates/user_daily, aggregates/model_daily, aggregates/channel_daily, shared/people
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS total_calls, min_date, max_date
FROM (
    SELECT 'dws_user_daily', count(*), sum(call_count), min(stat_date), max(stat_date) FROM user_daily
    UNION ALL SELECT 'dws_model_daily', count(*), sum(call_count), min(stat_date), max(stat_date) FROM model_daily
    UNION ALL SELECT 'dws_channel_daily', count(*), sum(call_count), min(stat_date), max(stat_date) FROM channel_daily
    UNION ALL SELECT 'dws_user_lifecycle', count(*), sum(call_count), min(first_use_date), max(first_use_date) FROM people
) sizes(table_name, row_count, total, min_date, max_date)

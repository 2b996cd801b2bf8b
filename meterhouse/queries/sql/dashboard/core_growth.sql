-- uses: shared/card_days, shared/topups, shared/people, metrics/funnel_daily
SELECT label, stat_date, new_users, activated_new_users,
    (SELECT count(DISTINCT user_id) FROM topups JOIN people USING (user_id) WHERE day = stat_date AND signup_day = day)
        AS d0_paying_users,
    d3_retention_rate
FROM card_days JOIN funnel_daily USING (stat_date)

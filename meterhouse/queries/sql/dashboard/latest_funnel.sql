-- uses: metrics/funnel_daily
SELECT registered_users, active_users, paying_users, new_users, activated_new_users, activation_rate, conversion_rate
FROM funnel_daily QUALIFY stat_date = max(stat_date) OVER ()

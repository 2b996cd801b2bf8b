-- uses: shared/card_days, shared/topups, shared/people, metrics/daily_summary, dashboard/registration_activation
SELECT label, stat_date, active_users AS dau, paying_users, new_revenue AS daily_revenue,
    (SELECT count(DISTINCT user_id) FROM topups JOIN people USING (user_id) WHERE day = stat_date AND topup_count > 1)
        AS repurchase_users,
    total_registered, total_activated, inactive_pool
FROM card_days JOIN daily_summary USING (stat_date) JOIN registration_activation USING (stat_date)

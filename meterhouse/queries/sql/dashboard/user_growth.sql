-- uses: metrics/daily_summary
SELECT stat_date, new_users, active_users, paying_users
FROM daily_summary QUALIFY rank() OVER (ORDER BY stat_date DESC) <= 30

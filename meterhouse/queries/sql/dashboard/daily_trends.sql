-- uses: metrics/daily_summary
SELECT stat_date, active_users AS dau, total_calls, total_revenue, arpu, conversion_rate
FROM daily_summary QUALIFY rank() OVER (ORDER BY stat_date DESC) <= 30

-- uses: metrics/funnel_daily
SELECT stat_date, retention_rate, conversion_rate, repurchase_rate
FROM funnel_daily QUALIFY rank() OVER (ORDER BY stat_date DESC) <= 30

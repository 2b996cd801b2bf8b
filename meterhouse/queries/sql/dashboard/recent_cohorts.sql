-- uses: metrics/new_user_conversion
FROM new_user_conversion QUALIFY rank() OVER (ORDER BY cohort_date DESC) <= 30

-- uses: dashboard/latest_activation, shared/calls
SELECT (SELECT max(day) FROM calls) AS stat_date, * EXCLUDE ("position") FROM latest_activation

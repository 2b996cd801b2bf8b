-- The columns of demand_forecast that are not learned.
-- uses: shared/calls
SELECT model_name, DATE '2025-02-20' + ahead::INT AS stat_date,
    count(*) FILTER (day = stat_date) AS actual_calls,
    count(*) FILTER (day = stat_date - 7) AS last_week_calls
FROM (SELECT model_name, day, unnest(range(1, 8)) AS ahead FROM calls WHERE model_name IS NOT NULL)
GROUP BY 1, 2 HAVING bool_or(day BETWEEN '2025-01-24' AND '2025-02-20')

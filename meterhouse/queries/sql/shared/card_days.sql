-- The two complete days that the dashboard's cards show.
-- uses: shared/calls
SELECT [NULL, 'today', 'yesterday'][row_number() OVER (ORDER BY day DESC)] AS label, day AS stat_date
FROM (SELECT DISTINCT day FROM calls)
QUALIFY label IS NOT NULL

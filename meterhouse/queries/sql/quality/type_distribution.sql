-- uses: streams/sync_progress
SELECT type, type_name, log_count, round((100 * log_count / sum(log_count) OVER ())::DECIMAL(30, 9), 2)::DOUBLE AS pct
FROM sync_progress

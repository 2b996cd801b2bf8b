-- The numbers of files hold while every day fits into one.
-- uses: shared/logs
SELECT day AS log_date, count(*) AS log_count, min(id) AS min_id, max(id) AS max_id,
    coalesce(sum(quota), 0)::BIGINT AS total_quota, coalesce(sum(amount), 0)::DECIMAL(28, 6) AS revenue,
    count(DISTINCT sync_date) AS load_count, load_count AS files_before, 1::BIGINT AS files_after
FROM logs GROUP BY day

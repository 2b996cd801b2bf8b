-- A page belongs to the first night whose 03:00, which is 19:00 UTC of the day before, follows its fetch.
-- The mark of a night is the highest id stored or fetched before it.
-- uses: shared/opened_pages, shared/items, raw/fetched_logs
WITH nights AS (
    SELECT DATE '2025-03-01' + n::INT AS run_date, run_date - INTERVAL 5 HOUR AS closes,
        if(n = 0, '-infinity'::TIMESTAMP, closes - INTERVAL 1 DAY) AS opens
    FROM range(4) AS t(n)
), marked AS (
    SELECT *, greatest(
        (SELECT coalesce(max(id), 0) FROM ods_logs),
        (SELECT max(id) FROM items WHERE kind = 'log' AND fetched_at < opens)) AS mark
    FROM nights
), added AS (
    SELECT fetched_logs.*, run_date AS night
    FROM fetched_logs JOIN marked ON sync_time >= opens AND sync_time < closes AND id > mark
), dated AS (
    WITH ods_logs AS (SELECT *, DATE '1970-01-01' AS night FROM main.ods_logs UNION ALL FROM added)
    FROM {{shared/logs}}
), taken AS (
    SELECT run_date, kind, id, fetched_at::DATE AS sync_date
    FROM items JOIN nights ON fetched_at >= opens AND fetched_at < closes
)
SELECT run_date,
    (SELECT count(*) FROM opened_pages WHERE kind <> 'lookup' AND fetched_at >= opens AND fetched_at < closes) AS pages_read,
    mark,
    (SELECT count(*) FROM added WHERE night = run_date) AS logs_added,
    (SELECT count(*) FROM taken t WHERE t.run_date = m.run_date AND kind = 'log')
        - (SELECT count(*) FROM added WHERE night = run_date) AS items_skipped,
    (SELECT count(DISTINCT (id, sync_date)) FROM taken t
        WHERE t.run_date = m.run_date AND kind = 'user' AND id IS NOT NULL) AS users_loaded,
    (SELECT count(DISTINCT (id, sync_date)) FROM taken t
        WHERE t.run_date = m.run_date AND kind = 'channel' AND id IS NOT NULL) AS channels_loaded,
    (SELECT count(DISTINCT user_id) FROM dated WHERE night = run_date) AS changed_users,
    (SELECT count(DISTINCT user_id) FROM dated WHERE night <= run_date) AS total_users,
    (SELECT count(*) FROM dated WHERE night <= run_date AND type = 2) AS total_calls,
    (SELECT coalesce(sum(amount), 0)::DECIMAL(28, 6) FROM dated WHERE night <= run_date) AS total_revenue,
    (SELECT count(DISTINCT user_id) FROM dated WHERE night <= run_date AND type = 2 AND day >= run_date - 7) AS active_7d_users,
    -- A night's call shows in the summary once a run from that night on has had its day within 30 days.
    (SELECT count(DISTINCT (day, user_id)) FROM dated
        WHERE type = 2 AND (night = '1970-01-01' OR night <= run_date AND day BETWEEN night - 30 AND run_date)
    ) AS summary_user_days
FROM marked m

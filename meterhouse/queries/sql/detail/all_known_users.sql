-- uses: shared/masked_accounts, shared/calls
SELECT * EXCLUDE (sync_date),
    (SELECT min(day) FROM calls c WHERE c.user_id = a.user_id AND c.sync_date <= a.sync_date) AS first_use_date,
    (SELECT max(day) FROM calls c WHERE c.user_id = a.user_id AND c.sync_date <= a.sync_date) AS last_use_date,
    sync_date AS source_sync_date
FROM masked_accounts a
QUALIFY sync_date = max(sync_date) OVER (PARTITION BY user_id)

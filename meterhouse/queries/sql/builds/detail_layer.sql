-- uses: detail/log_type_mix, raw/latest_accounts
SELECT *, (SELECT count(*) FROM latest_accounts) AS user_count FROM log_type_mix

SELECT DISTINCT * FROM ods_users QUALIFY sync_date = max(sync_date) OVER ()

-- Every snapshot row once, without personal data.
SELECT DISTINCT id AS user_id,
    'user_' || id AS username_masked,
    'user_' || id || '@' || if(email LIKE '%@%', split_part(email, '@', 2), 'unknown.com') AS email_masked,
    'user_' || id AS display_name_masked,
    role, status, group_name, quota, used_quota, request_count, aff_count, inviter_id, sync_date
FROM ods_users

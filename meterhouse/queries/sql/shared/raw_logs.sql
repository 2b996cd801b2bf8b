-- Every raw log once, with its time in Asia/Shanghai, which is eight hours ahead of UTC all year.
SELECT DISTINCT *, make_timestamp((created_at + 8 * 3600) * 1000000) AS local_time, local_time::DATE AS day
FROM ods_logs

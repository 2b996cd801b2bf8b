-- uses: shared/logs
SELECT d.*, s.sync_date AS snapshot_date, s.name AS channel_name, s.status AS channel_status
FROM (
    SELECT day AS stat_date, channel AS channel_id,
        count(*) FILTER (type = 2) AS call_count, count(*) FILTER (type = 4) AS error_count,
        round(avg(if(type = 4, 100, 0))::DECIMAL(30, 9), 2)::DOUBLE AS error_rate
    FROM logs WHERE type IN (2, 4) AND channel <> 0 GROUP BY ALL
) d ASOF LEFT JOIN ods_channels s ON s.id = d.channel_id AND d.stat_date > s.sync_date

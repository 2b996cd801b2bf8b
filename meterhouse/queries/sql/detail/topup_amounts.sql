SELECT DISTINCT id AS log_id, user_id,
    coalesce(try_cast(coalesce(
        regexp_extract_all(content, '充值金额:[\s\v\x85\pZ]*[＄$¥￥]([0-9]+(\.[0-9]+)?)', 1)[1],
        regexp_extract_all(content, '[＄$¥￥]([0-9]+(\.[0-9]+)?)', 1)[1]
    ) AS DECIMAL(18, 6)), 0) AS topup_amount
FROM ods_logs WHERE type = 1

-- uses: shared/people, shared/calls
SELECT (SELECT max(day) FROM calls) AS stat_date,
    count(*) AS total_paying_users,
    sum(if(topup_count = 1, 1, 0))::BIGINT AS single_purchase_users,
    sum(if(topup_count BETWEEN 2 AND 5, 1, 0))::BIGINT AS low_frequency_users,
    sum(if(topup_count BETWEEN 6 AND 20, 1, 0))::BIGINT AS mid_frequency_users,
    sum(if(topup_count > 20, 1, 0))::BIGINT AS high_frequency_users,
    round((100 * single_purchase_users / count(*))::DECIMAL(30, 9), 2)::DOUBLE AS single_purchase_rate,
    round((100 * low_frequency_users / count(*))::DECIMAL(30, 9), 2)::DOUBLE AS low_frequency_rate,
    round((100 * mid_frequency_users / count(*))::DECIMAL(30, 9), 2)::DOUBLE AS mid_frequency_rate,
    round((100 * high_frequency_users / count(*))::DECIMAL(30, 9), 2)::DOUBLE AS high_frequency_rate,
    round(avg(if(topup_count > 1, 100, 0))::DECIMAL(30, 9), 2)::DOUBLE AS overall_repurchase_rate
FROM people WHERE topup_count > 0

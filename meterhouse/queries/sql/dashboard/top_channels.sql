-- uses: dashboard/channel_details, metrics/channel_attribution
SELECT "position", channel, new_users, paying_users, revenue,
    (SELECT round(avg(a.conversion_rate)::DECIMAL(30, 9), 2)::DOUBLE FROM channel_attribution a WHERE first_model = channel)
        AS avg_conversion_rate
FROM channel_details WHERE "position" <= 10

-- uses: shared/calls
SELECT (isodow(day) - 1)::INT AS log_weekday, hour(local_time)::INT AS log_hour,
    count(*) AS call_count, count(DISTINCT user_id) AS user_count, sum(tokens)::BIGINT AS total_tokens,
    count(*) FILTER (is_stream) AS stream_calls, max(calls_that_minute) AS peak_minute_calls
FROM (SELECT *, count(*) OVER (PARTITION BY date_trunc('minute', local_time)) AS calls_that_minute FROM calls)
GROUP BY ALL

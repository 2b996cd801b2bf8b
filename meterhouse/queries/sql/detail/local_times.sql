-- uses: shared/raw_logs
SELECT id AS log_id, day AS log_date, local_time AS log_datetime, hour(local_time)::INT AS log_hour,
    (isodow(day) - 1)::INT AS log_weekday, week(day)::INT AS log_week, month(day)::INT AS log_month, year(day)::INT AS log_year
FROM raw_logs

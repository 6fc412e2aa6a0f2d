-- Every Monday to Friday from the first run's month to the last run's, ranked within its month.
WITH days AS (
    SELECT unnest(generate_series(date_trunc(
        'month', min(run_date)), last_day(max(run_date)), INTERVAL 1 DAY))::DATE AS day
    FROM runs
)
SELECT day AS business_day, date_trunc('month', day)::DATE AS month,
    (row_number() OVER (PARTITION BY date_trunc('month', day) ORDER BY day))::INT AS from_start,
    (row_number() OVER (PARTITION BY date_trunc('month', day) ORDER BY day DESC))::INT AS from_end
FROM days
WHERE isodow(day) <= 5

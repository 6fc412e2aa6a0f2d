SELECT DISTINCT run_id, run_date, strftime(run_date, '%Y%m%d') AS date_key,
    date_trunc('month', run_date)::DATE AS month_start, last_day(run_date) AS month_end,
    isodow(run_date) IN (1, 5) AS weekly_due,
    CASE isodow(run_date) WHEN 5 THEN run_date WHEN 1 THEN run_date - 3 END AS weekly_reference,
    coalesce(from_start <= 5 OR from_end <= 3, false) AS monthly_due,
    CASE WHEN from_end <= 3 THEN last_day(run_date) + 1 WHEN from_start <= 5 THEN month END AS monthly_reference
FROM runs
LEFT JOIN business_calendar ON business_day = run_date

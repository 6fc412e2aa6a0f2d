SELECT feed_id, business_day AS missed_date, isodow(business_day) IN (1, 5) AS weekly_due,
    from_start <= 5 OR from_end <= 3 AS monthly_due, max(run_date) AS last_run_date
FROM (SELECT DISTINCT feed_id, run_date, max(run_date) OVER (PARTITION BY feed_id) AS final_date FROM runs)
JOIN business_calendar ON business_day BETWEEN run_date AND final_date
GROUP BY feed_id, business_day, from_start, from_end
HAVING max(run_date) < business_day

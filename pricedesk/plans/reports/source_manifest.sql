SELECT run_id, feed_id, run_date, list_position(['daily', 'weekly', 'monthly'], cadence) - 1 AS ordinal,
    upper(cadence[1]) || cadence[2:] AS category, url
FROM discover_reports
JOIN run_calendar USING (run_id, run_date)
WHERE CASE cadence WHEN 'weekly' THEN weekly_due WHEN 'monthly' THEN monthly_due ELSE true END

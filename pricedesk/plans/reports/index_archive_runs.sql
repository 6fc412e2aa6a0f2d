SELECT run_id, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS n_dates
FROM (SELECT run_id, run_date FROM report_pages UNION SELECT run_id, run_date FROM workbooks)
GROUP BY run_id

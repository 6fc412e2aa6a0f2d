WITH candidates AS (
    SELECT capture_id, tenor, label, date_trunc('month', report_date) AS report_month, list_filter(
        range(-1, 11),
        lambda ahead: lower(label) IN (
            lower(strftime(date_trunc('month', report_date) + to_months(ahead::INT), '%B')),
            lower(strftime(date_trunc('month', report_date) + to_months(ahead::INT), '%b'))
        )
    )[1]::INT AS months_ahead
    FROM parse_range_lines
    JOIN normalize_date USING (capture_id)
    WHERE tenor < 3 AND report_date IS NOT NULL
)
SELECT capture_id, tenor, label, (report_month + to_months(tenor))::DATE AS assumed_month,
    (report_month + to_months(months_ahead))::DATE AS named_month, months_ahead - tenor AS shift
FROM candidates

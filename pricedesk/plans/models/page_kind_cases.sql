-- The rows that classify_report_pages gives a kind for.
SELECT capture_id, run_date >= DATE '2024-03-01' AS held_out, if(count(DISTINCT kind) = 1, min(kind), NULL) AS label
FROM captures
LEFT JOIN page_labels USING (capture_id)
WHERE role = 'report' AND html IS NOT NULL
GROUP BY capture_id, run_date

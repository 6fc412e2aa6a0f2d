WITH versions AS (
    SELECT capture_id, url, lag(capture_id) OVER fetches AS old_capture_id,
        string_split(text, chr(10)) AS new_lines, string_split(lag(text) OVER fetches, chr(10)) AS old_lines
    FROM report_texts
    WHERE status = 200 AND text <> ''
    WINDOW fetches AS (PARTITION BY url ORDER BY fetched_at, capture_id)
)
SELECT capture_id, url, old_capture_id,
    (list_unique(new_lines || old_lines) - list_unique(old_lines))::INT AS lines_added,
    (list_unique(new_lines || old_lines) - list_unique(new_lines))::INT AS lines_removed
FROM versions
WHERE new_lines <> old_lines

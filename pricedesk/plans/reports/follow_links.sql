WITH fetched AS (
    SELECT run_id, url, capture_id, status, html, count(*) OVER (PARTITION BY run_id, url) AS attempts
    FROM captures
    WHERE role = 'report'
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, capture_id DESC) = 1
)
SELECT run_id, category, url, coalesce(attempts, 0)::INT AS attempts, capture_id, status AS http_status,
    CASE
        WHEN url IS NULL THEN 'no_link'
        WHEN capture_id IS NULL THEN 'not_captured'
        WHEN status = 200 AND html IS NOT NULL THEN 'fetched'
        ELSE 'failed'
    END AS outcome
FROM source_manifest
LEFT JOIN fetched USING (run_id, url)

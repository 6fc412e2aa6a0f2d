WITH neighbours AS (
    SELECT feed_id, issue, lag(issue) OVER (PARTITION BY feed_id ORDER BY issue) AS earlier
    FROM weekly_links
    WHERE issue > 0 AND NOT is_reissue
)
SELECT feed_id, earlier + 1 AS first_missing, issue - 1 AS last_missing, issue - earlier - 1 AS n_missing
FROM neighbours
WHERE issue - earlier > 1

-- The true counts that approx_distinct_links estimates.
SELECT role, period, count(*) AS n_links, count(DISTINCT (feed_id, href)) AS n_documents
FROM (
    SELECT role, feed_id, href, unnest([strftime(run_date, '%Y-%m'), 'all']) AS period
    FROM captures
    JOIN extract_anchors USING (capture_id)
    WHERE role IN ('listing', 'search') AND href <> ''
)
GROUP BY role, period

WITH offering AS (
    SELECT capture_id, 'listing' AS role FROM extract_anchors
    GROUP BY capture_id
    HAVING first(href ORDER BY pos) FILTER (text ILIKE '%Daily North America%') != ''
        AND first(href ORDER BY pos) FILTER (text ILIKE '%North America Aromatics - Benzene Contract Price%') != ''
    UNION ALL
    SELECT capture_id, 'search' FROM latest_issue WHERE place = 1
), fetched AS (
    SELECT run_id, capture_id, role, fetched_at, offering.capture_id IS NULL AS failed
    FROM captures LEFT JOIN offering USING (capture_id, role)
    WHERE role IN ('listing', 'search')
), stepped AS (
    SELECT *, role = 'listing' OR lag(role) OVER run IS DISTINCT FROM 'listing' AS opens,
        epoch(fetched_at - lag(fetched_at) OVER run) AS waited
    FROM fetched
    WINDOW run AS (PARTITION BY run_id ORDER BY fetched_at, capture_id)
), tried AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY fetched_at, capture_id) AS attempt FROM stepped
)
SELECT run_id, feed_id, run_date, count(DISTINCT attempt) AS attempts,
    if(count(DISTINCT role) < 2, attempts, count(DISTINCT attempt) FILTER (failed)) AS failures,
    coalesce(date_sub('second', min(fetched_at), max(fetched_at)), 0) AS seconds_spent,
    CASE
        WHEN attempts = 0 THEN 'never_tried'
        WHEN count(DISTINCT role) < 2
            OR arg_max(failed, attempt) FILTER (role = 'listing') OR arg_max(failed, attempt) FILTER (role = 'search')
            THEN if(attempts >= 5, 'gave_up', 'stopped_early')
        ELSE if(failures > 0, 'recovered', 'clean')
    END AS outcome,
    attempts > 5 AS over_limit, count(*) FILTER (opens AND waited < 5 * (attempt - 1)) > 0 AS hasty
FROM (SELECT DISTINCT run_id, feed_id, run_date FROM runs)
LEFT JOIN tried USING (run_id)
GROUP BY run_id, feed_id, run_date

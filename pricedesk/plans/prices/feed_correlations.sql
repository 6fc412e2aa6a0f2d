WITH changes AS (
    SELECT today.feed_id, hub, today.run_date, today.price / earlier.price - 1 AS change
    FROM valid_prices AS today
    JOIN feeds USING (feed_id)
    JOIN valid_prices AS earlier ON earlier.feed_id = today.feed_id AND earlier.ordinal = today.ordinal
        AND earlier.run_date = today.run_date - if(isodow(today.run_date) = 1, 3, 1)
    WHERE today.ordinal = 0 AND isodow(today.run_date) <= 5
)
SELECT a.feed_id AS feed_a, b.feed_id AS feed_b, a.hub, count(*)::INT AS n_days,
    if(count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1, corr(a.change, b.change), NULL) AS correlation
FROM changes AS a
JOIN changes AS b ON b.hub = a.hub AND b.run_date = a.run_date AND a.feed_id < b.feed_id
GROUP BY a.feed_id, b.feed_id, a.hub
HAVING count(*) >= 20

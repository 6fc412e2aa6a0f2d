WITH RECURSIVE links AS (
    SELECT a.feed_id AS one, b.feed_id AS other
    FROM forward_curve_spreads AS a
    JOIN forward_curve_spreads AS b USING (run_date, m0, m1, m2)
    GROUP BY a.feed_id, b.feed_id
    HAVING count(*) >= 20
), reach AS (
    SELECT DISTINCT feed_id, feed_id AS reached FROM price_history
    UNION
    SELECT feed_id, other FROM reach JOIN links ON one = reached
)
SELECT feed_id, min(reached) AS group_id, count(*)::INT AS group_size FROM reach GROUP BY feed_id

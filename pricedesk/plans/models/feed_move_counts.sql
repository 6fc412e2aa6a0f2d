-- The feeds that cluster_feeds gives a cluster for.
WITH months AS (SELECT DISTINCT feed_id, month FROM valid_prices WHERE ordinal = 0)
SELECT months.feed_id, count(*)::INT AS n_moves
FROM months
JOIN months AS earlier ON earlier.feed_id = months.feed_id AND earlier.month = months.month - INTERVAL 1 MONTH
GROUP BY months.feed_id
HAVING count(*) >= 6

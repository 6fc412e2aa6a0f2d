SELECT hub, run_date, ordinal, count(*)::INT AS n_feeds, median(price) AS consensus, min(price) AS low,
    max(price) AS high, first(feed_id ORDER BY price, feed_id) AS low_feed_id,
    first(feed_id ORDER BY price DESC, feed_id) AS high_feed_id
FROM valid_prices
JOIN feeds USING (feed_id)
WHERE hub IS NOT NULL
GROUP BY hub, run_date, ordinal

SELECT feed_id, run_date,
    max(price) FILTER (ordinal = 0) AS m0, max(price) FILTER (ordinal = 1) AS m1, max(price) FILTER (ordinal = 2) AS m2,
    m1 - m0 AS spread_1, m2 - m1 AS spread_2,
    CASE
        WHEN sign(spread_1) <> sign(spread_2) THEN 'mixed'
        WHEN sign(spread_1) = sign(spread_2) THEN ['backwardation', 'flat', 'contango'][sign(spread_1) + 2]
    END AS shape
FROM valid_prices
WHERE ordinal IN (0, 1, 2)
GROUP BY feed_id, run_date

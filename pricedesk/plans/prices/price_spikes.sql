WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, ordinal ORDER BY run_date) AS place
    FROM valid_prices
    WHERE ordinal IN (0, 1, 2)
)
SELECT days.feed_id, days.ordinal, days.run_date, days.price, median(near.price) AS usual, days.price / usual AS ratio,
    coalesce(ratio NOT BETWEEN 0.9 AND 1.1, false) AS spike
FROM days
LEFT JOIN days AS near
    ON near.feed_id = days.feed_id AND near.ordinal = days.ordinal AND abs(near.place - days.place) BETWEEN 1 AND 3
GROUP BY days.feed_id, days.ordinal, days.run_date, days.price

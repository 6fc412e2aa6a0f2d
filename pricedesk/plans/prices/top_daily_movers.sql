WITH days AS (
    SELECT run_date, feed_id, price, lag(price) OVER (PARTITION BY feed_id ORDER BY run_date) AS previous_price,
        (price - previous_price) / previous_price AS move
    FROM valid_prices
    WHERE ordinal = 0
)
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY abs(move) DESC, feed_id))::INT AS place,
    feed_id, price, previous_price, move
FROM days
WHERE move IS NOT NULL
QUALIFY place <= 10

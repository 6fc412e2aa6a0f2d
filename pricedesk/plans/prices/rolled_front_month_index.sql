WITH days AS (
    SELECT feed_id, run_date, price, lag(run_date) OVER (PARTITION BY feed_id ORDER BY run_date) AS day_before
    FROM valid_prices
    WHERE ordinal = 0
), factors AS (
    SELECT days.feed_id, days.run_date, days.price, days.price / earlier.price AS factor
    FROM days
    LEFT JOIN valid_prices AS earlier ON earlier.feed_id = days.feed_id AND earlier.run_date = day_before
        AND earlier.ordinal = date_diff('month', day_before, days.run_date)
)
SELECT *, 100 * exp(coalesce(sum(ln(factor)) OVER (PARTITION BY feed_id ORDER BY run_date), 0)) AS index_level
FROM factors

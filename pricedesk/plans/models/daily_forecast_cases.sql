-- The rows that forecast_daily_price gives a forecast for.
SELECT feed_id, run_date, price, lag(price) OVER (PARTITION BY feed_id ORDER BY run_date) AS previous_price
FROM valid_prices
WHERE ordinal = 0
QUALIFY run_date >= DATE '2023-09-01' AND previous_price IS NOT NULL

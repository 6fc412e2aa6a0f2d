SELECT feed_id, ordinal, run_date, price, list_reduce(
    list(price) OVER (PARTITION BY feed_id, ordinal ORDER BY run_date),
    lambda level, quote: 0.7 * level + 0.3 * least(greatest(quote, 0.8 * level), 1.2 * level)
) AS smoothed
FROM valid_prices
WHERE ordinal IN (0, 1, 2)

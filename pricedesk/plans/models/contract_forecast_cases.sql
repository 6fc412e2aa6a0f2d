-- The rows that predict_contract_price gives a prediction for.
SELECT feed_id, start AS month, arg_max(price, run_date) AS contract,
    lag(arg_max(price, run_date)) OVER (PARTITION BY feed_id ORDER BY start) AS previous_contract
FROM contracts
JOIN (SELECT feed_id, min(run_date) AS first_spot FROM valid_prices WHERE ordinal = 0 GROUP BY feed_id) USING (feed_id)
WHERE day(start) = 1
GROUP BY feed_id, start, first_spot
QUALIFY start >= DATE '2023-08-01' AND previous_contract IS NOT NULL AND first_spot < start

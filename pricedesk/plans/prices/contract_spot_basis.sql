SELECT days.feed_id, days.run_date, days.price AS spot, start AS contract_start, terms.price AS contract,
    days.price - terms.price AS basis
FROM valid_prices AS days
LEFT JOIN contracts AS terms ON terms.feed_id = days.feed_id AND greatest(start, terms.run_date) <= days.run_date
WHERE ordinal = 0
QUALIFY row_number() OVER (PARTITION BY days.feed_id, days.run_date ORDER BY start DESC, terms.run_date DESC) = 1

WITH days AS (
    SELECT feed_id, ordinal,
        unnest(generate_series(min(run_date), max(final_date), INTERVAL 1 DAY))::DATE AS business_day
    FROM valid_prices
    JOIN (SELECT feed_id, max(run_date) AS final_date FROM price_history GROUP BY feed_id) USING (feed_id)
    GROUP BY feed_id, ordinal
)
SELECT days.*, price, run_date AS source_date, (business_day - run_date)::INT AS age_days
FROM days
ASOF JOIN valid_prices AS known
    ON known.feed_id = days.feed_id AND known.ordinal = days.ordinal AND business_day >= run_date
WHERE isodow(business_day) <= 5

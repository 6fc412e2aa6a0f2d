WITH weeks AS (
    SELECT feed_id, run_date - ((isodow(run_date) + 2) % 7)::INT AS friday, arg_max(price, run_date) AS weekly
    FROM valid_prices
    WHERE ordinal = 3
    GROUP BY feed_id, friday
)
SELECT weeks.feed_id, friday, weekly, count(price)::INT AS n_days, avg(price) AS daily_mean,
    weekly / daily_mean AS ratio, weekly NOT BETWEEN min(price) AND max(price) AS outside
FROM weeks
LEFT JOIN valid_prices AS days
    ON days.feed_id = weeks.feed_id AND ordinal = 0 AND run_date BETWEEN friday - 4 AND friday
GROUP BY weeks.feed_id, friday, weekly

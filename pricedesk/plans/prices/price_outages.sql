WITH days AS (
    SELECT *, lag(price) OVER series AS price_before, lead(run_date) OVER series AS next_date,
        row_number() OVER series - row_number() OVER (PARTITION BY feed_id, ordinal, priced ORDER BY run_date)
            AS stretch
    FROM (SELECT *, coalesce(isfinite(price), false) AS priced FROM standing_entries)
    WINDOW series AS (PARTITION BY feed_id, ordinal ORDER BY run_date)
)
SELECT feed_id, ordinal, min(run_date) AS first_date, max(run_date) AS last_date, count(*)::INT AS n_reports,
    last(next_date ORDER BY run_date) AS recovered_on, first(price_before ORDER BY run_date) AS price_before
FROM days
WHERE NOT priced
GROUP BY feed_id, ordinal, stretch

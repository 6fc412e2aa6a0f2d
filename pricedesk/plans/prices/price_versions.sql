WITH openers AS (
    SELECT * FROM (SELECT DISTINCT * FROM price_history)
    WINDOW entries AS (PARTITION BY feed_id, run_date, ordinal ORDER BY recorded_at, entry_id)
    QUALIFY row_number() OVER entries = 1 OR price IS DISTINCT FROM lag(price) OVER entries
)
SELECT feed_id, run_date, ordinal, (row_number() OVER versions)::INT AS version, entry_id, price,
    recorded_at AS valid_from, lead(recorded_at) OVER versions AS valid_to
FROM openers
WINDOW versions AS (PARTITION BY feed_id, run_date, ordinal ORDER BY recorded_at, entry_id)

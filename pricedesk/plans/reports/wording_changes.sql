WITH notices AS (
    SELECT prices.run_id, prices.feed_id, prices.run_date, string_split(text, '$') AS parts
    FROM monthly_price AS prices
    JOIN follow_links USING (run_id)
    JOIN html_to_text USING (capture_id)
    WHERE category = 'Monthly' AND status = 'missing'
), amounts AS (
    SELECT *, regexp_extract_all(array_to_string(parts[1:sign], '$'), '[A-Za-z]+') AS words
    FROM (SELECT *, unnest(range(1, len(parts))) AS sign FROM notices)
    WHERE regexp_matches(parts[sign + 1], '^[\s\x0b\x85\p{Z}]*\d')
)
SELECT coalesce(lower(array_to_string(words[greatest(len(words) - 2, 1):], ' ')), '') AS phrase,
    count(*) AS n_mentions, count(DISTINCT run_id) AS n_runs, count(DISTINCT feed_id) AS n_feeds,
    min(run_date) AS first_date, max(run_date) AS last_date
FROM amounts
GROUP BY phrase

WITH blocks AS (
    SELECT capture_id, string_split(regexp_extract(
        text,
        replace('(?is)Benzene \(Houston, TX basis\)', ' ', '[\s\x0b\x85\p{Z}]*')
            || '.*?Cents per gallon(.*?)USD per metric ton \(converted\)',
        1
    ), chr(10)) AS lines
    FROM report_texts
), matched AS (
    SELECT capture_id, place, regexp_extract(
        regexp_replace(line, '[\s\x0b\x85\p{Z}]+', ' ', 'g'),
        '^ ?([A-Za-z]+) ([0-9.,]+) to ([0-9.,]+)', ['label', 'low', 'high']
    ) AS quote
    FROM (SELECT capture_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM blocks)
)
SELECT capture_id, (row_number() OVER (PARTITION BY capture_id ORDER BY place) - 1)::INT AS tenor, quote.label AS label,
    try_cast(replace(quote.low, ',', '') AS DOUBLE) AS low, try_cast(replace(quote.high, ',', '') AS DOUBLE) AS high,
    (low + high) / 2 AS mean
FROM matched
WHERE quote.label <> ''

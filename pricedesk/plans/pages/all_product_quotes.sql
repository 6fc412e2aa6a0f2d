WITH lines AS (
    SELECT capture_id, line_pos::INT AS line_pos,
        regexp_replace(raw, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS line
    FROM (
        SELECT capture_id, unnest(parts) AS raw, unnest(range(len(parts))) AS line_pos
        FROM (SELECT capture_id, string_split(text, chr(10)) AS parts FROM report_texts)
    )
), marked AS (
    SELECT *,
        CASE WHEN contains(line, '(') AND line ILIKE '%basis)' THEN lower(coalesce(
            nullif(regexp_replace(split_part(line, '(', 1), '[\s\x0b\x85\p{Z}]+$', ''), ''),
            lag(line) OVER (PARTITION BY capture_id ORDER BY line_pos), ''
        )) END AS heading,
        CASE lower(line)
            WHEN 'cents per gallon' THEN 'cents_per_gallon' WHEN 'usd per metric ton (converted)' THEN 'usd_per_ton'
        END AS caption,
        regexp_extract(
            regexp_replace(line, '[\s\x0b\x85\p{Z}]+', ' ', 'g'),
            '^([A-Za-z]+) ([0-9.,]+) to ([0-9.,]+)', ['label', 'low', 'high']
        ) AS quote
    FROM lines
), sections AS (
    SELECT *, count(heading) OVER (PARTITION BY capture_id ORDER BY line_pos) AS section FROM marked
)
SELECT capture_id, line_pos, first_value(heading) OVER above AS product,
    last_value(caption IGNORE NULLS) OVER above AS unit, quote.label AS label,
    try_cast(replace(quote.low, ',', '') AS DOUBLE) AS low, try_cast(replace(quote.high, ',', '') AS DOUBLE) AS high,
    (low + high) / 2 AS mean
FROM sections
WINDOW above AS (PARTITION BY capture_id, section ORDER BY line_pos)
QUALIFY product IS NOT NULL AND unit IS NOT NULL AND quote.label <> ''

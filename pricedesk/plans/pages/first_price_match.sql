WITH mentions AS (
    SELECT capture_id, unnest([1, 2]) AS priority, unnest(['settlement', 'average']) AS phrase, unnest([
        regexp_extract(
            text, '(?i)settlement price of[\s\x0b\x85\p{Z}]*\$(\d+(?:\.\d+)?)[\s\x0b\x85\p{Z}]*per gallon', 1
        ),
        regexp_extract(text, '(?i)average value of[\s\x0b\x85\p{Z}]*\$(\d+(?:\.\d+)?)[\s\x0b\x85\p{Z}]*per gallon', 1)
    ]) AS amount
    FROM report_texts
)
SELECT capture_id, phrase, amount, round(amount::DECIMAL(30, 12) * 100, 2)::VARCHAR::DOUBLE AS cents
FROM mentions
WHERE amount <> ''
QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY priority) = 1

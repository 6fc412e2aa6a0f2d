-- Every filled cell once, with the number or date that it holds.
WITH filled AS (
    SELECT DISTINCT *,
        trim(regexp_replace(text, '[\s\x0b\x85\p{Z}]+', ' ', 'g')) AS tidy FROM sheet_cells WHERE text <> ''
)
SELECT sheet_id, row_idx, col_idx, text,
    if(regexp_full_match(tidy, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(tidy AS DOUBLE), NULL) AS number,
    coalesce(
        try_strptime(regexp_extract(tidy, '\d{1,2} [A-Za-z]{3} \d{4}'), '%d %b %Y')::DATE,
        try_cast(regexp_extract(tidy, '\d{4}-\d\d-\d\d') AS DATE)
    ) AS day
FROM filled

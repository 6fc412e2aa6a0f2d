WITH shapes AS (
    SELECT capture_id, text,
        regexp_extract(regexp_replace(text, '[\s\x0b\x85\p{Z}]+', ' ', 'g'), '\d{1,2} [A-Za-z]{3} \d{4}') AS dmy_text,
        if(dmy_text LIKE '%0000', NULL, try_strptime(dmy_text, '%d %b %Y')::DATE) AS dmy,
        regexp_extract(text, '\d{4}-\d\d-\d\d') AS iso_text,
        if(iso_text LIKE '0000%', NULL, try_cast(iso_text AS DATE)) AS iso
    FROM report_texts
)
SELECT capture_id, coalesce(strftime(coalesce(dmy, iso), '%Y%m%d'), text[1:10]) AS date_text,
    coalesce(dmy, iso) AS report_date,
    CASE WHEN dmy IS NOT NULL THEN 'dmy' WHEN iso IS NOT NULL THEN 'iso' WHEN text IS NOT NULL THEN 'raw' END AS shape
FROM shapes

SELECT DISTINCT entry_id,
    coalesce(round(try_cast(price::VARCHAR AS DECIMAL(38, 18)), 1)::VARCHAR, 'N/A') AS price_text,
    try_cast(regexp_extract(reference_date, '^[\s\x0b\x85\p{Z}]*([+-]?\d+)[\s\x0b\x85\p{Z}]*$', 1) AS BIGINT)
        AS reference_key,
    if(reference_key IS NULL, reference_date, NULL) AS reference_text,
    try_cast(regexp_extract(actual_date, '^[\s\x0b\x85\p{Z}]*([+-]?\d+)[\s\x0b\x85\p{Z}]*$', 1) AS BIGINT)
        AS actual_key,
    if(actual_key IS NULL, actual_date, NULL) AS actual_text
FROM price_history

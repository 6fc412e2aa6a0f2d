WITH dated AS (
    SELECT feed_id, run_date, ordinal,
        try_strptime(regexp_extract(reference_date, '^[\s\x0b\x85\p{Z}]*(\d{8})[\s\x0b\x85\p{Z}]*$', 1), '%Y%m%d')
            AS stated,
        try_strptime(regexp_extract(actual_date, '^[\s\x0b\x85\p{Z}]*(\d{8})[\s\x0b\x85\p{Z}]*$', 1), '%Y%m%d')
            AS printed,
        if(year(stated) > 0, stated::DATE, NULL) AS meant, if(year(printed) > 0, printed::DATE, NULL) AS actual,
        if(ordinal IN (3, 4), meant, run_date) AS period
    FROM valid_prices
)
SELECT feed_id, run_date, ordinal, (run_date - actual)::INT AS age_days, (meant - actual)::INT AS lag_days,
    CASE WHEN actual IS NOT NULL AND period IS NOT NULL THEN EXISTS (
        SELECT 1 FROM dated AS other
        WHERE other.feed_id = dated.feed_id AND other.ordinal = dated.ordinal
            AND other.actual = dated.actual AND other.period < dated.period
    ) END AS stale
FROM dated

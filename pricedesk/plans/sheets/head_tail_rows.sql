WITH stacked AS (
    SELECT 0 AS part, * FROM price_rows WHERE row_idx < 9
    UNION ALL
    SELECT 1, * FROM price_rows WHERE row_idx >= n_rows - 2
)
SELECT sheet_id, (row_number() OVER (PARTITION BY sheet_id ORDER BY part, row_idx) - 1)::INT AS ordinal, row_idx,
    label, low_text, high_text, (low + high) / 2 AS mean
FROM stacked

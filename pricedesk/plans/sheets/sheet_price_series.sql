WITH headed AS (
    SELECT layout.sheet_id, market.col_idx,
        regexp_replace(market.text, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS product,
        regexp_replace(below.text, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS kind
    FROM locate_price_column AS layout
    JOIN typed_cells AS market ON market.sheet_id = layout.sheet_id AND market.row_idx = market_row
    JOIN typed_cells AS below
        ON below.sheet_id = layout.sheet_id AND below.row_idx = type_row AND below.col_idx = market.col_idx
), series AS (
    SELECT sheet_id, product, kind, min(col_idx) AS series_col
    FROM headed
    WHERE col_idx > 0 AND product <> '' AND kind <> ''
    GROUP BY sheet_id, product, kind
)
SELECT sheet_id, product, kind, row_idx, feed_id, max(day) FILTER (col_idx = 0) AS price_date,
    max(number) FILTER (col_idx = series_col) AS low, max(number) FILTER (col_idx = series_col + 1) AS high,
    (low + high) / 2 AS mean
FROM series
JOIN archived_sheets USING (sheet_id)
JOIN typed_cells USING (sheet_id)
GROUP BY sheet_id, product, kind, row_idx, feed_id
HAVING price_date IS NOT NULL AND mean IS NOT NULL

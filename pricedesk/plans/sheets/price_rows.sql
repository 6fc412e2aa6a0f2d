-- Every row of the usable sheets, empty ones too, cut down to the date and price columns.
SELECT sheet_id, n_rows, row_idx,
    max(text) FILTER (col_idx = 0) AS label, max(day) FILTER (col_idx = 0) AS day,
    max(text) FILTER (col_idx = price_col) AS low_text, max(number) FILTER (col_idx = price_col) AS low,
    max(text) FILTER (col_idx = price_col + 1) AS high_text, max(number) FILTER (col_idx = price_col + 1) AS high
FROM (SELECT sheet_id, n_rows, price_col, unnest(range(n_rows))::INT AS row_idx FROM locate_price_column WHERE usable)
LEFT JOIN typed_cells USING (sheet_id, row_idx)
GROUP BY sheet_id, n_rows, row_idx

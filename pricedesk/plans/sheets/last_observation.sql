SELECT sheet_id, row_idx, low, high, (low + high) / 2 AS value,
    coalesce(strftime(day, '%Y%m%d'), label[1:10]) AS actual_date
FROM archived_sheets
LEFT JOIN (SELECT * FROM price_rows WHERE row_idx = n_rows - 1) USING (sheet_id)

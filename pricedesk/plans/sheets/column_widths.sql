SELECT sheet_id, col_idx, (coalesce(max(length(nullif(text, '0'))), 0) + 5)::INT AS width
FROM (SELECT sheet_id, unnest(range(max(col_idx) + 1))::INT AS col_idx FROM typed_cells GROUP BY sheet_id)
LEFT JOIN typed_cells USING (sheet_id, col_idx)
GROUP BY sheet_id, col_idx

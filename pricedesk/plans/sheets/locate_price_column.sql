WITH headers AS (
    SELECT sheet_id, coalesce(max(row_idx) + 1, 0) AS n_rows, coalesce(max(col_idx) + 1, 0) AS n_cols,
        max(row_idx) FILTER (col_idx = 0 AND row_idx < 20 AND text ILIKE '%MARKET%') AS market_row,
        coalesce(max(row_idx) FILTER (col_idx = 0 AND row_idx < 20 AND text ILIKE '%TYPE%'), max(row_idx)) AS type_row
    FROM archived_sheets
    LEFT JOIN typed_cells USING (sheet_id)
    GROUP BY sheet_id
), located AS (
    SELECT *, (
        SELECT min(col_idx)
        FROM typed_cells AS market
        JOIN typed_cells AS kind USING (sheet_id, col_idx)
        WHERE market.sheet_id = headers.sheet_id AND market.row_idx = market_row AND kind.row_idx = type_row
            AND contains(market.text, 'Benzene') AND contains(kind.text, 'Spot')
    ) AS price_col
    FROM headers
)
SELECT *, coalesce(price_col < n_cols - 1, false) AS usable FROM located

WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY run_date, sheet_id) AS place
    FROM archived_sheets
    JOIN locate_price_column USING (sheet_id)
)
SELECT later.sheet_id, later.feed_id, later.run_date, earlier.sheet_id AS old_sheet_id,
    earlier.price_col AS old_price_col, later.price_col,
    earlier.market_row IS DISTINCT FROM later.market_row OR earlier.type_row IS DISTINCT FROM later.type_row
        AS headers_moved,
    earlier.usable AND NOT later.usable AS broke
FROM ordered AS later
JOIN ordered AS earlier ON earlier.feed_id = later.feed_id AND earlier.place = later.place - 1
WHERE headers_moved OR earlier.price_col IS DISTINCT FROM later.price_col

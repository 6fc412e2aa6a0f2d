WITH observed AS (
    SELECT * FROM sheet_price_series JOIN archived_sheets USING (sheet_id, feed_id)
    QUALIFY row_number() OVER (PARTITION BY sheet_id, product, kind, price_date ORDER BY row_idx DESC) = 1
)
SELECT sheet_id, product, kind, price_date, feed_id, lag(sheet_id) OVER editions AS old_sheet_id,
    lag(low) OVER editions AS old_low, lag(high) OVER editions AS old_high, low, high
FROM observed
WINDOW editions AS (PARTITION BY feed_id, product, kind, price_date ORDER BY run_date, sheet_id)
QUALIFY old_low <> low OR old_high <> high

WITH firsts AS (
    SELECT * FROM all_product_quotes
    WHERE mean > 0
    QUALIFY row_number() OVER (PARTITION BY capture_id, product, label, unit ORDER BY line_pos) = 1
), factors AS (
    SELECT capture_id, product, label, gallon.mean AS gallon_mean, ton.mean AS ton_mean,
        ton.mean / gallon.mean AS factor
    FROM firsts AS gallon
    JOIN firsts AS ton USING (capture_id, product, label)
    WHERE gallon.unit = 'cents_per_gallon' AND ton.unit = 'usd_per_ton'
)
SELECT *, median(factor) OVER (PARTITION BY product) AS usual_factor,
    factor / usual_factor NOT BETWEEN 0.99 AND 1.01 AS suspect
FROM factors

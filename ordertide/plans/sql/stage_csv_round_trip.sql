SELECT * REPLACE (if(isfinite(price_per_unit), price_per_unit, NULL) AS price_per_unit)
FROM order_lines

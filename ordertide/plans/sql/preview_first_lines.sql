SELECT
    (row_number() OVER (ORDER BY order_ts NULLS LAST, line_id) - 1)::INT AS row_index,
    * REPLACE (if(isnan(price_per_unit), NULL, price_per_unit) AS price_per_unit)
FROM order_lines
QUALIFY row_index < 10

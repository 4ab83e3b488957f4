SELECT
    min(line_id) AS line_id, order_id, product_code, product_name, order_quantity, order_ts,
    if(isnan(price_per_unit), NULL, price_per_unit) AS price_per_unit, retailer_id, country,
    count(*) AS copies
FROM order_lines
GROUP BY ALL

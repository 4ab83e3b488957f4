-- uses: sales
SELECT
    line_id,
    avg(price_per_unit) OVER (PARTITION BY product_code) AS mean_price,
    (price_per_unit < 0.8 * mean_price - 1e-9)::INT AS is_promoted,
    price_per_unit * is_promoted AS price_x_promotion,
    if(price_per_unit < mean_price - 1e-9, (mean_price - price_per_unit) / mean_price, 0)
        AS discount_depth
FROM sales

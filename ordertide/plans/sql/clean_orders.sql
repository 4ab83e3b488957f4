-- uses: fenced_sales
SELECT
    line_id, order_id, product_code, product_name, order_quantity, order_ts, price_per_unit,
    retailer_id, country AS buyer_region_original, buyer_region, order_value_ghs,
    month(order_ts)::INT AS order_month,
    dayname(order_ts) AS order_day,
    year(order_ts)::INT AS order_year,
    (dense_rank() OVER (ORDER BY buyer_region NULLS LAST) - 1)::INT AS buyer_region_encoded,
    (dense_rank() OVER (ORDER BY dayname(order_ts)) - 1)::INT AS order_day_encoded
FROM fenced_sales
WHERE passes_three

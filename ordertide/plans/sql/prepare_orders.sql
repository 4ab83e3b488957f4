SELECT
    line_id,
    coalesce(buyer_region, country) AS buyer_region,
    country AS buyer_region_original,
    if(isfinite(price_per_unit), order_quantity * price_per_unit, NULL) AS order_value_ghs,
    order_ts::DATE AS order_date,
    year(order_ts)::INT AS order_year,
    quarter(order_ts)::INT AS order_quarter,
    month(order_ts)::INT AS order_month,
    week(order_ts)::INT AS order_week,
    dayname(order_ts) AS order_day,
    (isodow(order_ts) - 1)::INT AS day_of_week_num,
    (isodow(order_ts) >= 6)::INT AS is_weekend
FROM order_lines LEFT JOIN region_map USING (country)

-- uses: clean_orders, demand_context
SELECT
    clean_orders.*,
    order_date,
    quarter(order_ts)::INT AS order_quarter,
    week(order_ts)::INT AS order_week,
    (isodow(order_ts) - 1)::INT AS day_of_week_num,
    (isodow(order_ts) >= 6)::INT AS is_weekend,
    demand_context.* EXCLUDE (line_id, population, order_date, mean_price)
FROM clean_orders JOIN demand_context USING (line_id)
WHERE population = 'cleaned' AND lag_30 IS NOT NULL

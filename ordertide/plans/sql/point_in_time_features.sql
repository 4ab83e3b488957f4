-- uses: sales, daily_demand_features
WITH days AS (
    SELECT
        order_date,
        avg(daily_demand) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7_avg,
        avg(daily_demand) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30_avg,
        stddev_samp(daily_demand) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
            AS rolling_7_std
    FROM daily_demand_features
    WINDOW series AS (ORDER BY order_date)
), means AS (
    SELECT
        line_id, order_date, price_per_unit AS price,
        avg(price_per_unit) OVER (
            PARTITION BY product_code ORDER BY order_ts, line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS mean_price,
        avg(order_value_ghs) OVER (
            PARTITION BY buyer_region ORDER BY order_ts, line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS region_avg_order_value,
        avg(order_quantity) OVER (
            PARTITION BY retailer_id ORDER BY order_ts, line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS retailer_avg_quantity
    FROM sales
)
SELECT
    line_id, rolling_7_avg, rolling_30_avg, rolling_7_std,
    if(price < 0.8 * mean_price - 1e-9, 1, 0) AS is_promoted,
    price * is_promoted AS price_x_promotion,
    if(price < mean_price - 1e-9, (mean_price - price) / mean_price, 0) AS discount_depth,
    region_avg_order_value, retailer_avg_quantity
FROM means JOIN days USING (order_date)

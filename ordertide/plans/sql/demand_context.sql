-- The daily, promotion and history features of each line, within each of three populations:
-- the cleaned lines, all sales, and the earliest 80% of the sales.
-- uses: sales, fenced_sales
WITH lines AS (
    SELECT 'cleaned' AS population, * FROM fenced_sales WHERE passes_three
    UNION ALL BY NAME
    SELECT 'all' AS population, * FROM sales
    UNION ALL BY NAME
    SELECT 'early' AS population, * FROM sales
    QUALIFY row_number() OVER (ORDER BY order_ts, line_id) <= floor(count(*) OVER () * 0.8::DOUBLE)
), calendar AS (
    SELECT population,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM lines
    GROUP BY population
), totals AS (
    SELECT population, order_date, coalesce(sum(order_quantity), 0)::BIGINT AS daily_demand
    FROM calendar LEFT JOIN lines USING (population, order_date)
    GROUP BY ALL
), days AS (
    SELECT
        *,
        lag(daily_demand, 7) OVER series AS lag_7,
        lag(daily_demand, 14) OVER series AS lag_14,
        lag(daily_demand, 30) OVER series AS lag_30,
        avg(daily_demand) OVER (series ROWS 6 PRECEDING) AS rolling_7_avg,
        avg(daily_demand) OVER (series ROWS 29 PRECEDING) AS rolling_30_avg,
        stddev_samp(daily_demand) OVER (series ROWS 6 PRECEDING) AS rolling_7_std
    FROM totals
    WINDOW series AS (PARTITION BY population ORDER BY order_date)
)
SELECT
    line_id,
    days.*,
    avg(price_per_unit) OVER (PARTITION BY population, product_code) AS mean_price,
    (price_per_unit < 0.8 * mean_price - 1e-9)::INT AS is_promoted,
    price_per_unit * is_promoted AS price_x_promotion,
    if(price_per_unit < mean_price - 1e-9, (mean_price - price_per_unit) / mean_price, 0)
        AS discount_depth,
    coalesce(sum(order_quantity) OVER product, 0)::BIGINT AS product_total_demand,
    count(DISTINCT retailer_id) OVER product AS product_unique_buyers,
    count(*) OVER product AS product_order_freq,
    coalesce(sum(order_value_ghs) OVER product, 0) AS product_revenue,
    coalesce(order_date - max(order_date) OVER product, 999)::INT AS days_since_last_order,
    (days_since_last_order >= 60)::INT AS is_slow_mover,
    coalesce(
        avg(order_value_ghs) OVER region,
        avg(order_value_ghs) OVER (PARTITION BY population, buyer_region)
    ) AS region_avg_order_value,
    count(*) OVER retailer AS retailer_order_count,
    coalesce(
        avg(order_quantity) OVER retailer,
        avg(order_quantity) OVER (PARTITION BY population, retailer_id)
    ) AS retailer_avg_quantity,
    coalesce(sum(order_value_ghs) OVER retailer, 0) AS retailer_total_spend
FROM lines JOIN days USING (population, order_date)
WINDOW
    product AS (
        PARTITION BY population, product_code ORDER BY order_ts, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    region AS (
        PARTITION BY population, buyer_region ORDER BY product_code, order_ts, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    retailer AS (
        PARTITION BY population, retailer_id ORDER BY order_ts, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )

-- uses: sales
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM sales
), totals AS (
    SELECT order_date, coalesce(sum(order_quantity), 0)::BIGINT AS daily_demand
    FROM calendar LEFT JOIN sales USING (order_date)
    GROUP BY order_date
)
SELECT
    *,
    lag(daily_demand, 7) OVER series AS lag_7,
    lag(daily_demand, 14) OVER series AS lag_14,
    lag(daily_demand, 30) OVER series AS lag_30,
    avg(daily_demand) OVER (series ROWS 6 PRECEDING) AS rolling_7_avg,
    avg(daily_demand) OVER (series ROWS 29 PRECEDING) AS rolling_30_avg,
    stddev_samp(daily_demand) OVER (series ROWS 6 PRECEDING) AS rolling_7_std
FROM totals
WINDOW series AS (ORDER BY order_date)

-- uses: sales, feed_sales, daily_demand_features
WITH together AS (
    SELECT order_date, order_quantity FROM sales
    UNION ALL
    SELECT order_date, order_quantity FROM feed_sales ANTI JOIN order_lines USING (line_id)
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM together
), totals AS (
    SELECT order_date, coalesce(sum(order_quantity), 0)::BIGINT AS daily_demand
    FROM calendar LEFT JOIN together USING (order_date)
    GROUP BY order_date
), fresh AS (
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
)
SELECT
    fresh.*,
    CASE
        WHEN held.order_date IS NULL THEN 'inserted'
        WHEN list_bool_or([
            coalesce(abs(pair[1] - pair[2]) > 1e-6, pair[1] IS DISTINCT FROM pair[2])
            FOR pair IN list_zip(
                [fresh.daily_demand, fresh.lag_7, fresh.lag_14, fresh.lag_30,
                    fresh.rolling_7_avg, fresh.rolling_30_avg, fresh.rolling_7_std],
                [held.daily_demand, held.lag_7, held.lag_14, held.lag_30,
                    held.rolling_7_avg, held.rolling_30_avg, held.rolling_7_std]
            )
        ]) THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM fresh LEFT JOIN daily_demand_features AS held ON fresh.order_date = held.order_date

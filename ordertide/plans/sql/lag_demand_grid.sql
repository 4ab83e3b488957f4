-- uses: sales, daily_demand_features
WITH lagged AS (
    SELECT unnest([7, 14, 30]) AS lag_days, unnest([lag_7, lag_14, lag_30]) AS x, order_quantity AS y
    FROM sales JOIN daily_demand_features USING (order_date)
    WHERE lag_30 IS NOT NULL
), points AS (
    SELECT lag_days,
        (x - min(x) OVER grid) / nullif(max(x) OVER grid - min(x) OVER grid, 0) AS x_share,
        (y - min(y) OVER grid) / nullif(max(y) OVER grid - min(y) OVER grid, 0) AS y_share
    FROM lagged
    WINDOW grid AS (PARTITION BY lag_days)
)
SELECT
    lag_days,
    least(49, floor(50 * coalesce(x_share, 0) + 1e-9))::INT AS lag_bin,
    least(49, floor(50 * coalesce(y_share, 0) + 1e-9))::INT AS quantity_bin,
    count(*) AS line_count
FROM points
GROUP BY ALL

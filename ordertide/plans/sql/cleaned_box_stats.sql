-- uses: clean_orders
WITH stacked AS (
    SELECT
        unnest(['order_quantity', 'price_per_unit', 'order_value_ghs']) AS column_name,
        unnest([order_quantity, price_per_unit, order_value_ghs]) AS x
    FROM clean_orders
), boxes AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
    FROM stacked
    GROUP BY column_name
), judged AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM stacked JOIN boxes USING (column_name)
)
SELECT
    column_name, count(*) AS line_count, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM judged
GROUP BY ALL

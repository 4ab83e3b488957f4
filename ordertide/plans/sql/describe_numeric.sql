WITH stacked (column_name, x) AS (
    SELECT 'order_quantity', order_quantity::DOUBLE FROM order_lines
    UNION ALL SELECT 'price_per_unit', price_per_unit FROM order_lines
    UNION ALL SELECT 'order_value_ghs', order_quantity * price_per_unit FROM order_lines
)
SELECT
    column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum
FROM unnest(['order_quantity', 'price_per_unit', 'order_value_ghs']) AS wanted (column_name)
LEFT JOIN (SELECT * FROM stacked WHERE isfinite(x)) USING (column_name)
GROUP BY column_name

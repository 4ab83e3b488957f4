WITH points AS (
    SELECT price_per_unit AS x, order_quantity::DOUBLE AS y,
        (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) AS x_share,
        (y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0) AS y_share
    FROM order_lines
    WHERE order_quantity IS NOT NULL AND isfinite(price_per_unit)
)
SELECT
    least(49, floor(50 * coalesce(x_share, 0) + 1e-9))::INT AS price_bin,
    least(49, floor(50 * coalesce(y_share, 0) + 1e-9))::INT AS quantity_bin,
    count(*) AS line_count
FROM points
GROUP BY ALL

-- uses: clean_orders
WITH numbered AS (
    SELECT
        line_id, row_number() OVER (ORDER BY order_ts, line_id) - 1 AS row_index,
        if(row_index < floor(count(*) OVER () * 0.8::DOUBLE), 'train', 'test') AS split,
        order_ts, order_quantity, price_per_unit, order_value_ghs
    FROM clean_orders
), ranges AS (
    SELECT
        min(price_per_unit) AS price_low, max(price_per_unit) - price_low AS price_span,
        min(order_value_ghs) AS value_low, max(order_value_ghs) - value_low AS value_span
    FROM numbered
    WHERE split = 'train'
)
SELECT
    *,
    (SELECT (price_per_unit - price_low) / if(price_span = 0, 1, price_span) FROM ranges)
        AS price_per_unit_scaled,
    (SELECT (order_value_ghs - value_low) / if(value_span = 0, 1, value_span) FROM ranges)
        AS order_value_scaled
FROM numbered

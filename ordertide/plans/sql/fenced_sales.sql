-- Distinct sales with the three pairs of fences, and how many of those each line passes in turn.
-- uses: sales
WITH first_copies AS (
    SELECT * REPLACE (coalesce(product_name, 'Unknown') AS product_name)
    FROM sales
    QUALIFY line_id = min(line_id) OVER (
        PARTITION BY order_id, product_code, coalesce(product_name, 'Unknown'), order_quantity,
            order_ts, price_per_unit, retailer_id, country
    )
), by_quantity AS (
    SELECT * EXCLUDE (q),
        [q[1] - 1.5 * (q[2] - q[1]), q[2] + 1.5 * (q[2] - q[1])] AS quantity_fence,
        order_quantity BETWEEN quantity_fence[1] - 1e-9 AND quantity_fence[2] + 1e-9 AS passes_one
    FROM (
        SELECT *, quantile_cont(order_quantity::DOUBLE, [0.25, 0.75]) OVER () AS q FROM first_copies
    )
), by_price AS (
    SELECT * EXCLUDE (q),
        [q[1] - 1.5 * (q[2] - q[1]), q[2] + 1.5 * (q[2] - q[1])] AS price_fence,
        passes_one AND price_per_unit BETWEEN price_fence[1] - 1e-9 AND price_fence[2] + 1e-9
            AS passes_two
    FROM (
        SELECT *, quantile_cont(if(passes_one, price_per_unit, NULL), [0.25, 0.75]) OVER () AS q
        FROM by_quantity
    )
)
SELECT * EXCLUDE (q),
    [q[1] - 1.5 * (q[2] - q[1]), q[2] + 1.5 * (q[2] - q[1])] AS value_fence,
    passes_two AND order_value_ghs BETWEEN value_fence[1] - 1e-9 AND value_fence[2] + 1e-9
        AS passes_three
FROM (
    SELECT *, quantile_cont(if(passes_two, order_value_ghs, NULL), [0.25, 0.75]) OVER () AS q
    FROM by_price
)

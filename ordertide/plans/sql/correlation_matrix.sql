-- uses: prepare_orders, category_codes
WITH variables AS (
    SELECT
        line_id,
        unnest(['order_quantity', 'price_per_unit', 'order_value_ghs', 'order_month', 'order_day'])
            AS name,
        unnest([order_quantity, price_per_unit, order_value_ghs, order_month, first_seen_code]) AS raw
    FROM order_lines
    JOIN prepare_orders USING (line_id)
    JOIN category_codes ON column_name = 'order_day' AND category IS NOT DISTINCT FROM order_day
), finite AS (
    SELECT line_id, name, if(isfinite(raw), raw, NULL) AS x FROM variables
    UNION ALL
    SELECT 0, unnest(
        ['order_quantity', 'price_per_unit', 'order_value_ghs', 'order_month', 'order_day']
    ), NULL
)
SELECT
    a.name AS column_a, b.name AS column_b, regr_count(a.x, b.x)::BIGINT AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM finite AS a JOIN finite AS b USING (line_id)
GROUP BY ALL

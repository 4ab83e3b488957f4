-- uses: prepare_orders, describe_numeric
WITH lines AS (
    SELECT prepare_orders.*, coalesce(order_quantity, 0) AS quantity
    FROM prepare_orders JOIN order_lines USING (line_id)
)
SELECT 'shape' AS section, 'rows' AS label, count(*)::DOUBLE AS amount, NULL::INT AS rank_no
FROM lines
UNION ALL
SELECT 'shape', 'regions', count(DISTINCT buyer_region), NULL FROM lines
UNION ALL
SELECT 'describe', column_name || '.' || statistic, amount, NULL
FROM describe_numeric UNPIVOT INCLUDE NULLS (
    amount FOR statistic IN (n_values, mean, std, minimum, q1, median, q3, maximum)
)
UNION ALL
SELECT 'top_region', buyer_region, sum(quantity),
    row_number() OVER (ORDER BY sum(quantity) DESC, buyer_region)::INT AS place
FROM lines WHERE buyer_region IS NOT NULL GROUP BY buyer_region QUALIFY place <= 10
UNION ALL
SELECT 'month', order_month::TEXT, sum(quantity), NULL
FROM lines WHERE order_month IS NOT NULL GROUP BY order_month
UNION ALL
SELECT 'year', order_year::TEXT, sum(quantity), NULL
FROM lines WHERE order_year IS NOT NULL GROUP BY order_year

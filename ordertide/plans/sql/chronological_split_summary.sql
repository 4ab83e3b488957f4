-- uses: sales
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY order_ts, line_id) AS i, count(*) OVER ()::DOUBLE AS n
    FROM sales
), splits AS (
    SELECT *, 'two_way' AS scheme, if(i <= floor(n * 0.8), 'train', 'test') AS split FROM numbered
    UNION ALL
    SELECT *, 'three_way',
        if(i <= floor(n * 0.7), 'train', if(i <= floor(n * 0.85), 'validation', 'test'))
    FROM numbered
)
SELECT
    scheme, split, count(*) AS row_count, sum(order_quantity)::BIGINT AS total_quantity,
    min(order_date) AS first_date, max(order_date) AS last_date,
    arg_min(line_id, i) AS first_line_id, arg_max(line_id, i) AS last_line_id
FROM splits
GROUP BY scheme, split

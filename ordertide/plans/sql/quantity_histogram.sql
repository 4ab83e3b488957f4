WITH amounts AS (
    SELECT order_quantity::DOUBLE AS x, min(x) OVER () AS low, max(x) OVER () AS high
    FROM order_lines
    WHERE order_quantity IS NOT NULL
), filled AS (
    SELECT if(low = high, 0, least(49, floor(50 * (x - low) / (high - low) + 1e-9))) AS bin_no,
        count(*) AS line_count
    FROM amounts
    GROUP BY ALL
), bins AS (
    SELECT unnest(range(if(low = high, 1, 50))) AS bin_no, low, (high - low) / 50 AS width
    FROM (SELECT DISTINCT low, high FROM amounts)
)
SELECT
    bins.bin_no::INT AS bin_no, round(low + bins.bin_no * width, 6) AS bin_low,
    round(low + (bins.bin_no + 1) * width, 6) AS bin_high, coalesce(line_count, 0) AS line_count
FROM bins LEFT JOIN filled ON bins.bin_no = filled.bin_no

WITH grid AS (
    SELECT
        unnest(range(200)) AS point_no, min(order_quantity)::DOUBLE AS low,
        max(order_quantity)::DOUBLE AS high, count(order_quantity) AS n,
        stddev_samp(order_quantity) * pow(n, -0.2) AS bandwidth
    FROM order_lines
    HAVING low < high
), amounts AS (
    SELECT order_quantity AS x, count(*) AS lines FROM order_lines GROUP BY x
), curve AS (
    SELECT *, (SELECT sum(lines * exp(-0.5 * pow((quantity - x) / bandwidth, 2))) FROM amounts)
        / (n * bandwidth * sqrt(2 * pi())) AS estimate
    FROM (SELECT *, low + (high - low) * point_no / 199 AS quantity FROM grid)
)
SELECT point_no::INT AS point_no, quantity, bandwidth, if(estimate < 1e-100, 0, estimate) AS density
FROM curve

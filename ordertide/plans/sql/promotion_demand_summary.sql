-- uses: sales, promotion_features
WITH amounts AS (
    SELECT is_promoted, order_quantity::DOUBLE AS x FROM sales JOIN promotion_features USING (line_id)
), boxes AS (
    SELECT is_promoted, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
    FROM amounts
    GROUP BY is_promoted
), judged AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM amounts JOIN boxes USING (is_promoted)
)
SELECT
    is_promoted, count(*) AS line_count, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM judged
GROUP BY ALL

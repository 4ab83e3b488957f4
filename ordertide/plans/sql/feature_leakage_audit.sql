-- uses: demand_context
WITH lines AS (
    SELECT * EXCLUDE (order_date, mean_price) FROM demand_context WHERE population <> 'cleaned'
    UNION ALL BY NAME
    SELECT 'early' AS population
), stacked AS (
    SELECT *
    FROM lines
    UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (line_id, population))))
)
SELECT
    feature_name,
    count(line_id) AS lines_checked,
    count(*) FILTER (
        (whole.x IS NULL) <> (early.x IS NULL)
        OR abs(whole.x - early.x) > 1e-6 * greatest(1, whole.x)
    ) AS lines_changed,
    lines_changed > 0 AS leaks
FROM (SELECT * FROM stacked WHERE population = 'early') AS early
LEFT JOIN (SELECT * FROM stacked WHERE population = 'all') AS whole USING (line_id, feature_name)
GROUP BY feature_name

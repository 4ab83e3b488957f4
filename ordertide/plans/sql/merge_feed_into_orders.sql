WITH history AS (
    SELECT * REPLACE (if(isnan(price_per_unit), NULL, price_per_unit) AS price_per_unit) FROM order_lines
), feed AS (
    SELECT DISTINCT * EXCLUDE (received_at)
        REPLACE (if(isnan(price_per_unit), NULL, price_per_unit) AS price_per_unit)
    FROM order_feed
), changed AS (
    SELECT * FROM feed EXCEPT SELECT * FROM history
)
SELECT *, 'unchanged' AS change_type FROM history ANTI JOIN changed USING (line_id)
UNION ALL
SELECT *, if(line_id IN (SELECT line_id FROM history), 'updated', 'inserted') FROM changed

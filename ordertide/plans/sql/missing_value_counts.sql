WITH counts AS (
    SELECT count(*) - count(COLUMNS(*)) AS '\0'
    FROM (
        SELECT * REPLACE (if(isnan(price_per_unit), NULL, price_per_unit) AS price_per_unit) FROM order_lines
    )
)
SELECT *, (SELECT count(*) FROM order_lines) AS total_rows, 9 AS total_columns
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing_count)

-- uses: log_entries
SELECT
    model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY order_ts, line_id, log_id) - 1)::INT
        AS point_no,
    line_id, order_ts, actual, predicted
FROM log_entries JOIN order_lines USING (line_id)
WHERE order_ts IS NOT NULL
QUALIFY point_no < 300

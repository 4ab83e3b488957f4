-- uses: log_entries
SELECT
    model_name, coalesce(product_code, 'unknown') AS product_code, count(*) AS n_scored,
    sum(actual) AS actual_units, sum(greatest(error, 0)) AS over_units,
    sum(greatest(-error, 0)) AS under_units, avg(abs(error)) AS mae
FROM log_entries LEFT JOIN order_lines USING (line_id)
GROUP BY 1, 2

-- uses: log_entries
SELECT
    model_name, date_trunc('week', logged_at)::DATE AS week_start, count(*) AS n_scored,
    if(abs(avg(error)) <= 1e-9, 0, avg(error)) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM log_entries
WHERE logged_at IS NOT NULL
GROUP BY 1, 2

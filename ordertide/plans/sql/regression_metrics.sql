-- uses: log_entries
SELECT
    model_name,
    count(*) AS n_scored,
    round_even(sqrt(avg(error * error)), 4) AS rmse,
    round_even(avg(abs(error)), 4) AS mae,
    if(min(actual) = max(actual), NULL, round_even(1 - avg(error * error) / var_pop(actual), 4))
        AS r2,
    row_number() OVER (ORDER BY rmse, model_name)::INT AS rmse_rank
FROM log_entries
GROUP BY model_name

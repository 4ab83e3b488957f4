-- uses: log_entries
SELECT
    model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY logged_at DESC, log_id DESC)::INT AS recency,
    log_id, logged_at, actual, predicted, abs(error) AS error
FROM log_entries
WHERE logged_at IS NOT NULL
QUALIFY recency <= 10

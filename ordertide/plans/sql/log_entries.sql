-- The usable rows of the prediction log, without retried writes.
SELECT DISTINCT *, predicted - actual AS error
FROM prediction_log
WHERE model_name IS NOT NULL AND isfinite(actual) AND isfinite(predicted)

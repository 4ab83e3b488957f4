-- uses: feature_values
WITH terms AS (
    SELECT model_name, intercept, len(terms) AS term_count, unnest(terms, recursive := true)
    FROM saved_models
    WHERE isfinite(intercept)
)
SELECT
    model_name, line_id, order_quantity AS actual,
    intercept + sum(
        weight * coalesce((x - scale_min) / if(scale_max = scale_min, 1, scale_max - scale_min), x)
    ) AS predicted
FROM terms JOIN feature_values USING (feature)
WHERE isfinite(weight)
GROUP BY model_name, line_id, order_quantity, intercept, term_count
HAVING count(*) = term_count
UNION ALL
SELECT model_name, unnest((SELECT list({line_id: line_id, actual: order_quantity})
    FROM build_model_input), recursive := true), intercept
FROM saved_models
WHERE isfinite(intercept) AND len(terms) = 0

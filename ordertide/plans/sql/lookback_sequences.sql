-- uses: feature_values
WITH ranges AS (
    SELECT feature, min(x) AS low, if(max(x) = low, 1, max(x) - low) AS span
    FROM feature_values
    WHERE split = 'train'
    GROUP BY feature
), scaled AS (
    SELECT line_id, row_index, split, order_quantity,
        list((x - low) / span ORDER BY feature_no) AS features
    FROM feature_values JOIN ranges USING (feature)
    GROUP BY ALL
)
SELECT
    line_id, split, order_quantity AS target, list(line_id) OVER earlier AS history_line_ids,
    list(features) OVER earlier AS history
FROM scaled
WINDOW earlier AS (PARTITION BY split ORDER BY row_index ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 14

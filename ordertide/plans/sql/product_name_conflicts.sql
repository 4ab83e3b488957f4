-- uses: scored_lines
SELECT
    product_code, count(DISTINCT [product_name]) AS name_count, count(*) AS line_count,
    name_count * line_count AS fanout_rows, min(sentiment_score) AS min_score,
    max(sentiment_score) AS max_score, min_score < 0 AND max_score > 0 AS sign_conflict
FROM scored_lines
WHERE product_code IS NOT NULL
GROUP BY product_code
HAVING name_count > 1

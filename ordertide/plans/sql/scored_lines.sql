-- Every order line with the score of its name.
-- uses: name_scores
SELECT order_lines.*, scored_text, sentiment_score
FROM order_lines
JOIN name_scores ON order_lines.product_name IS NOT DISTINCT FROM name_scores.product_name

-- uses: scored_lines
SELECT DISTINCT product_code, product_name, scored_text, sentiment_score FROM scored_lines

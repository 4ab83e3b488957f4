-- uses: sales
SELECT
    retailer_id, product_code, count(*) AS line_count,
    sum(line_count) OVER (PARTITION BY retailer_id)::BIGINT AS order_count
FROM sales
GROUP BY retailer_id, product_code
QUALIFY row_number() OVER (
    PARTITION BY retailer_id ORDER BY line_count DESC, min((order_ts, line_id))
) = 1

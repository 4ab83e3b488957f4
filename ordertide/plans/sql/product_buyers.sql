-- uses: sales
WITH first_sales AS (
    SELECT * FROM sales
    QUALIFY row_number() OVER (PARTITION BY product_code, retailer_id ORDER BY order_ts, line_id) = 1
)
SELECT
    product_code, retailer_id,
    row_number() OVER (PARTITION BY product_code ORDER BY order_ts, line_id) AS buyer_no,
    order_ts AS first_order_ts, count(*) OVER (PARTITION BY product_code) AS buyer_count
FROM first_sales

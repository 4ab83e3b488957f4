-- uses: sales
SELECT
    row_number() OVER (ORDER BY count(*) DESC, min((order_ts, line_id)))::INT AS rank_no,
    retailer_id, count(*) AS order_count, avg(order_quantity) AS avg_quantity,
    avg(order_value_ghs) AS avg_order_value
FROM sales
GROUP BY retailer_id
QUALIFY rank_no <= 5

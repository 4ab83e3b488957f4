-- uses: sales
SELECT
    line_id,
    retailer_id,
    count(*) OVER earlier AS retailer_order_count,
    coalesce(avg(order_quantity) OVER earlier, avg(order_quantity) OVER (PARTITION BY retailer_id))
        AS retailer_avg_quantity,
    coalesce(sum(order_value_ghs) OVER earlier, 0) AS retailer_total_spend
FROM sales
WINDOW earlier AS (
    PARTITION BY retailer_id ORDER BY order_ts, line_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)

-- uses: sales
SELECT
    line_id,
    buyer_region,
    coalesce(
        avg(order_value_ghs) OVER (
            PARTITION BY buyer_region ORDER BY product_code, order_ts, line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        avg(order_value_ghs) OVER (PARTITION BY buyer_region)
    ) AS region_avg_order_value
FROM sales

-- uses: sales
WITH months AS (
    SELECT
        coalesce(buyer_region, 'unknown') AS buyer_region, month(order_ts)::INT AS order_month,
        count(*) AS line_count, sum(order_quantity)::BIGINT AS total_quantity,
        sum(order_value_ghs) AS total_value
    FROM sales
    GROUP BY 1, 2
)
SELECT
    *,
    total_quantity / sum(total_quantity) OVER (PARTITION BY buyer_region) AS region_share,
    row_number() OVER (PARTITION BY buyer_region ORDER BY total_quantity DESC, order_month)::INT
        AS month_rank
FROM months

-- uses: sales
SELECT
    line_id,
    product_code,
    coalesce(sum(order_quantity) OVER earlier, 0)::BIGINT AS product_total_demand,
    count(DISTINCT retailer_id) OVER earlier AS product_unique_buyers,
    count(*) OVER earlier AS product_order_freq,
    coalesce(sum(order_value_ghs) OVER earlier, 0) AS product_revenue,
    coalesce(order_date - max(order_date) OVER earlier, 999)::INT AS days_since_last_order,
    (days_since_last_order >= 60)::INT AS is_slow_mover
FROM sales
WINDOW earlier AS (
    PARTITION BY product_code ORDER BY order_ts, line_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)

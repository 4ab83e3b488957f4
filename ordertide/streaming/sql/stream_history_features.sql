-- uses: sales, feed_sales
WITH known AS (
    SELECT * FROM sales
    UNION ALL BY NAME
    SELECT * FROM feed_sales ANTI JOIN order_lines USING (line_id)
)
SELECT
    line_id,
    coalesce(sum(order_quantity) OVER product, 0)::BIGINT AS product_total_demand,
    count(DISTINCT retailer_id) OVER product AS product_unique_buyers,
    count(*) OVER product AS product_order_freq,
    coalesce(sum(order_value_ghs) OVER product, 0) AS product_revenue,
    greatest(0, coalesce(order_date - max(order_date) OVER product, 999))::INT
        AS days_since_last_order,
    (days_since_last_order >= 60)::INT AS is_slow_mover,
    count(*) OVER retailer AS retailer_order_count,
    avg(order_quantity) OVER retailer AS retailer_avg_quantity,
    coalesce(sum(order_value_ghs) OVER retailer, 0) AS retailer_total_spend
FROM known
WINDOW
    product AS (
        PARTITION BY product_code ORDER BY received_at NULLS FIRST, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    retailer AS (
        PARTITION BY retailer_id ORDER BY received_at NULLS FIRST, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
QUALIFY received_at IS NOT NULL

-- uses: feed_sales
SELECT
    order_date, coalesce(buyer_region, 'unknown') AS buyer_region,
    sum(order_quantity)::BIGINT AS daily_demand, sum(order_value_ghs) AS total_value,
    count(*) AS line_count, count(*) FILTER (received_at::DATE > order_date) AS late_lines
FROM feed_sales
GROUP BY 1, 2

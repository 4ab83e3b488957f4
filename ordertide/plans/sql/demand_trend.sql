SELECT
    order_ts,
    coalesce(sum(order_quantity), 0)::BIGINT AS total_quantity,
    sum(total_quantity) OVER (PARTITION BY order_ts::DATE)::BIGINT AS day_quantity
FROM order_lines
WHERE order_ts IS NOT NULL
GROUP BY order_ts

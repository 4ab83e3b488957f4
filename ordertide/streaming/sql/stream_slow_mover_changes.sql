-- uses: feed_sales
WITH gaps AS (
    SELECT *, floor(epoch(
        order_ts - lag(order_ts) OVER (PARTITION BY product_code ORDER BY received_at, line_id)
    ) / 86400)::INT AS gap_days, coalesce(gap_days >= 60, false) AS is_slow_mover
    FROM feed_sales
)
SELECT line_id, product_code, order_ts, gap_days, is_slow_mover
FROM gaps
QUALIFY is_slow_mover
    <> lag(is_slow_mover, 1, false) OVER (PARTITION BY product_code ORDER BY received_at, line_id)

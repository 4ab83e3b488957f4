-- The sales that profiles are built from: the history in time order, the feed in arrival order.
-- uses: sales, feed_sales
SELECT 'history' AS source, row_number() OVER (ORDER BY order_ts, line_id) AS turn, * FROM sales
UNION ALL BY NAME
SELECT 'feed' AS source, row_number() OVER (ORDER BY received_at, line_id) AS turn, * FROM feed_sales

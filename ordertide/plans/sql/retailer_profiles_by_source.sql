-- uses: profile_sales
WITH lines AS (
    SELECT *, floor(epoch(
        order_ts - lag(order_ts) OVER (PARTITION BY source, retailer_id ORDER BY turn)
    ) / 86400)::INT AS gap
    FROM profile_sales
)
SELECT
    source,
    retailer_id,
    count(*) AS order_count,
    avg(order_quantity) AS avg_quantity,
    avg(order_value_ghs) AS avg_order_value,
    arg_max(order_ts, turn) AS last_order_date,
    list(order_quantity::DOUBLE ORDER BY turn)[-30:] AS demand_history,
    coalesce(list(gap ORDER BY turn) FILTER (gap > 0), [])[-10:] AS reorder_pattern,
    count(DISTINCT product_code) AS distinct_products,
    list_max(map_values(histogram(product_code)))::BIGINT AS top_product_lines,
    list_sort([
        {region: entry.key, line_count: entry.value::BIGINT}
        FOR entry IN map_entries(histogram(coalesce(buyer_region, 'unknown')))
    ]) AS preferred_regions
FROM lines
GROUP BY source, retailer_id

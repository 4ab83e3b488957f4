-- uses: profile_sales
SELECT
    source,
    product_code,
    count(*) AS total_orders,
    sum(order_quantity)::DOUBLE AS total_quantity_sold,
    sum(order_value_ghs) AS total_revenue,
    avg(order_quantity) AS avg_order_quantity,
    count(DISTINCT retailer_id) AS buyer_count,
    list(order_quantity::DOUBLE ORDER BY turn)[-30:] AS demand_history,
    list_sort([
        {region: entry.key, line_count: entry.value::BIGINT}
        FOR entry IN map_entries(histogram(coalesce(buyer_region, 'unknown')))
    ]) AS buyer_regions,
    arg_max(order_ts, turn) AS last_sale_date,
    coalesce(floor(epoch(last_sale_date - list(order_ts ORDER BY turn)[-2]) / 86400), 0)::INT
        AS days_since_last_sale,
    days_since_last_sale >= 60 AS is_slow_mover
FROM profile_sales
GROUP BY source, product_code

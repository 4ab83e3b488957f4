-- uses: feed_sales
SELECT
    line_id, order_id, product_code, coalesce(product_name, 'Unknown') AS product_name,
    order_quantity, order_ts, price_per_unit, retailer_id, buyer_region, order_value_ghs, received_at
FROM feed_sales
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_code, coalesce(product_name, 'Unknown'), order_quantity, order_ts,
        price_per_unit, retailer_id, country
    ORDER BY received_at, line_id
) = 1

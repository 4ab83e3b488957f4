-- Complete, uncancelled order lines with a positive quantity and price.
SELECT
    order_lines.*,
    order_ts::DATE AS order_date,
    order_quantity * price_per_unit AS order_value_ghs,
    coalesce(buyer_region, country) AS buyer_region
FROM order_lines LEFT JOIN region_map USING (country)
WHERE retailer_id IS NOT NULL AND product_code IS NOT NULL AND order_ts IS NOT NULL
    AND order_quantity > 0 AND price_per_unit > 0 AND isfinite(price_per_unit)
    AND (order_id IS NULL OR NOT starts_with(order_id, 'C'))

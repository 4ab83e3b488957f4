-- uses: fenced_sales, clean_orders, split_and_scale_orders
WITH fences AS (
    SELECT min(quantity_fence) AS q, min(price_fence) AS p, min(value_fence) AS v FROM fenced_sales
), ranges AS (
    SELECT
        min(price_per_unit) AS price_low, max(price_per_unit) - price_low AS price_span,
        min(order_value_ghs) AS value_low, max(order_value_ghs) - value_low AS value_span
    FROM split_and_scale_orders
    WHERE split = 'train'
), lines AS (
    SELECT DISTINCT
        order_feed.*, coalesce(buyer_region, country) AS region,
        order_quantity * price_per_unit AS amount,
        (SELECT fences FROM fences) AS fence, (SELECT ranges FROM ranges) AS fit
    FROM order_feed LEFT JOIN region_map USING (country)
)
SELECT
    line_id,
    CASE
        WHEN retailer_id IS NULL OR product_code IS NULL OR order_ts IS NULL THEN 'incomplete'
        WHEN starts_with(order_id, 'C') THEN 'cancelled'
        WHEN order_quantity IS NULL OR order_quantity <= 0 THEN 'bad_quantity'
        WHEN price_per_unit IS NULL OR price_per_unit <= 0 OR NOT isfinite(price_per_unit)
            THEN 'bad_price'
        WHEN order_quantity NOT BETWEEN fence.q[1] - 1e-9 AND fence.q[2] + 1e-9
            THEN 'quantity_outlier'
        WHEN price_per_unit NOT BETWEEN fence.p[1] - 1e-9 AND fence.p[2] + 1e-9 THEN 'price_outlier'
        WHEN amount NOT BETWEEN fence.v[1] - 1e-9 AND fence.v[2] + 1e-9 THEN 'value_outlier'
        ELSE 'accepted'
    END AS verdict,
    if(verdict = 'accepted', codes.buyer_region_encoded, NULL) AS buyer_region_encoded,
    if(verdict = 'accepted', price_per_unit - fit.price_low, NULL)
        / if(fit.price_span = 0, 1, fit.price_span) AS price_per_unit_scaled,
    if(verdict = 'accepted', amount - fit.value_low, NULL)
        / if(fit.value_span = 0, 1, fit.value_span) AS order_value_scaled
FROM lines
LEFT JOIN (SELECT DISTINCT buyer_region, buyer_region_encoded FROM clean_orders) AS codes
    ON codes.buyer_region IS NOT DISTINCT FROM region

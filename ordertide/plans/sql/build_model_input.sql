-- uses: enrich_with_sentiment
SELECT
    line_id,
    row_number() OVER (ORDER BY order_ts, line_id) - 1 AS row_index,
    CASE
        WHEN row_index < floor(count(*) OVER () * 0.7::DOUBLE) THEN 'train'
        WHEN row_index < floor(count(*) OVER () * 0.85::DOUBLE) THEN 'validation'
        ELSE 'test'
    END AS split,
    order_ts,
    product_code,
    retailer_id,
    price_per_unit::DOUBLE AS price_per_unit,
    order_month::DOUBLE AS order_month,
    order_quarter::DOUBLE AS order_quarter,
    order_week::DOUBLE AS order_week,
    day_of_week_num::DOUBLE AS day_of_week_num,
    is_weekend::DOUBLE AS is_weekend,
    buyer_region_encoded::DOUBLE AS buyer_region_encoded,
    order_day_encoded::DOUBLE AS order_day_encoded,
    lag_7::DOUBLE AS lag_7,
    lag_14::DOUBLE AS lag_14,
    lag_30::DOUBLE AS lag_30,
    rolling_7_avg::DOUBLE AS rolling_7_avg,
    rolling_30_avg::DOUBLE AS rolling_30_avg,
    rolling_7_std::DOUBLE AS rolling_7_std,
    is_promoted::DOUBLE AS is_promoted,
    price_x_promotion::DOUBLE AS price_x_promotion,
    discount_depth::DOUBLE AS discount_depth,
    sentiment_score::DOUBLE AS sentiment_score,
    retailer_order_count::DOUBLE AS retailer_order_count,
    retailer_avg_quantity::DOUBLE AS retailer_avg_quantity,
    retailer_total_spend::DOUBLE AS retailer_total_spend,
    product_total_demand::DOUBLE AS product_total_demand,
    product_unique_buyers::DOUBLE AS product_unique_buyers,
    product_order_freq::DOUBLE AS product_order_freq,
    product_revenue::DOUBLE AS product_revenue,
    region_avg_order_value::DOUBLE AS region_avg_order_value,
    days_since_last_order::DOUBLE AS days_since_last_order,
    is_slow_mover::DOUBLE AS is_slow_mover,
    order_quantity::DOUBLE AS order_quantity
FROM enrich_with_sentiment

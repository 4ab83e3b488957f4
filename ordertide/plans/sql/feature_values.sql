-- The model input with one row per line and feature.
-- uses: build_model_input
SELECT
    line_id, row_index, split, order_quantity, feature, x,
    list_position([
        'price_per_unit', 'order_month', 'order_quarter', 'order_week', 'day_of_week_num',
        'is_weekend', 'buyer_region_encoded', 'order_day_encoded', 'lag_7', 'lag_14', 'lag_30',
        'rolling_7_avg', 'rolling_30_avg', 'rolling_7_std', 'is_promoted', 'price_x_promotion',
        'discount_depth', 'sentiment_score', 'retailer_order_count', 'retailer_avg_quantity',
        'retailer_total_spend', 'product_total_demand', 'product_unique_buyers',
        'product_order_freq', 'product_revenue', 'region_avg_order_value',
        'days_since_last_order', 'is_slow_mover'
    ], feature) AS feature_no
FROM build_model_input UNPIVOT (x FOR feature IN (COLUMNS(
    * EXCLUDE (line_id, row_index, split, order_ts, product_code, retailer_id, order_quantity)
)))

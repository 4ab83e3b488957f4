-- uses: build_demand_features, name_scores
SELECT build_demand_features.*, sentiment_score
FROM build_demand_features JOIN name_scores USING (product_name)

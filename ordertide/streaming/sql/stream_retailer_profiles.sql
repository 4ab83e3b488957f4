-- uses: retailer_profiles_by_source
SELECT * EXCLUDE (source) FROM retailer_profiles_by_source WHERE source = 'feed'

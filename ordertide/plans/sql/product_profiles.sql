-- uses: product_profiles_by_source
SELECT * EXCLUDE (source) FROM product_profiles_by_source WHERE source = 'history'

-- uses: retailer_profiles_by_source
SELECT * EXCLUDE (source), list_avg(reorder_pattern) AS avg_reorder_gap
FROM retailer_profiles_by_source
WHERE source = 'history'

-- uses: sales
SELECT retailer_id, 'product' AS kind, product_code AS choice, count(*) AS line_count
FROM sales GROUP BY ALL
UNION ALL
SELECT retailer_id, 'region', coalesce(buyer_region, 'unknown'), count(*) FROM sales GROUP BY ALL

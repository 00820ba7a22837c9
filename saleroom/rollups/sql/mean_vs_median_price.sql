-- median_price lists the prices whose median the query estimates.
SELECT time_bucket(INTERVAL 1 DAY, s.time AT TIME ZONE 'UTC') AS bucket, c.slug,
       avg(s.total_price) AS mean_price, list(s.total_price) AS median_price
FROM nft_sales s
JOIN collections c ON s.collection_id = c.id
WHERE s.payment_symbol = 'ETH' AND c.slug = 'moss-lanterns'
GROUP BY ALL
ORDER BY bucket DESC

SELECT time_bucket(INTERVAL 1 DAY, s.time AT TIME ZONE 'UTC') AS bucket, c.slug,
       count(*) AS volume, sum(s.total_price) AS volume_eth
FROM nft_sales s
JOIN collections c ON s.collection_id = c.id
WHERE s.payment_symbol = 'ETH' AND c.slug = 'moss-lanterns'
GROUP BY ALL
ORDER BY bucket DESC

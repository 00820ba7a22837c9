SELECT c.id AS collection_id, c.slug, count(*) AS total_volume, sum(s.total_price) AS total_volume_eth
FROM nft_sales s
JOIN collections c ON s.collection_id = c.id
WHERE s.payment_symbol = 'ETH'
GROUP BY c.id, c.slug
ORDER BY total_volume DESC, c.id

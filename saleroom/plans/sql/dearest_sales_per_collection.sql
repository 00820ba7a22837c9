SELECT s.collection_id,
       row_number() OVER (PARTITION BY c.id ORDER BY s.total_price DESC NULLS FIRST, s.id, s.time)::INT AS place,
       c.slug, s.id AS sale_id, s.time AT TIME ZONE 'UTC' AS time, s.asset_id, a.name AS nft, s.total_price
FROM nft_sales s
JOIN assets a ON s.asset_id = a.id
JOIN collections c ON s.collection_id = c.id
WHERE s.payment_symbol = 'ETH'
QUALIFY place <= 5

SELECT row_number() OVER (ORDER BY s.total_price DESC NULLS FIRST, s.id, s.time)::INT AS place,
       a.name AS nft, s.total_price, s.time AT TIME ZONE 'UTC' AS time, a.url
FROM nft_sales s
JOIN assets a ON s.asset_id = a.id
WHERE s.payment_symbol = 'ETH' AND s.collection_id IN (SELECT id FROM collections WHERE slug = 'moss-lanterns')
QUALIFY place <= 5
ORDER BY place

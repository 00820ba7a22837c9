SELECT row_number() OVER (ORDER BY max(s.total_price) DESC NULLS FIRST, a.id, s.time)::INT AS place,
       a.id AS asset_id, any_value(a.img_url) AS img_url, any_value(a.name) AS name,
       max(s.total_price) AS price, s.time AT TIME ZONE 'UTC' AS sold
FROM nft_sales s
JOIN assets a ON s.asset_id = a.id
WHERE s.payment_symbol = 'ETH' AND s.time <= TIMESTAMPTZ '2021-10-12 00:00:00+00'
  AND s.collection_id IN (SELECT id FROM collections WHERE slug = 'moss-lanterns')
GROUP BY a.id, s.time
QUALIFY place <= 5
ORDER BY place

SELECT row_number() OVER (ORDER BY count(*) DESC, s.asset_id, c.name NULLS LAST)::INT AS place,
       s.asset_id, count(*) AS volume, a.name AS nft, a.url, c.name AS collection_name
FROM nft_sales s
JOIN assets a ON s.asset_id = a.id
JOIN collections c ON s.collection_id = c.id
WHERE s.time > TIMESTAMPTZ '2021-09-29 00:00:00+00'
GROUP BY s.asset_id, c.name, a.name, a.url
QUALIFY place <= 10
ORDER BY place

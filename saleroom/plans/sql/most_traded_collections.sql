SELECT row_number() OVER (ORDER BY count(*) DESC, c.id)::INT AS place,
       c.id AS collection_id, c.name AS collection_name,
       count(*) AS sale_count, count(DISTINCT s.asset_id) AS nft_count
FROM nft_sales s
JOIN collections c ON s.collection_id = c.id
WHERE s.time > TIMESTAMPTZ '2021-09-13 00:00:00+00'
GROUP BY c.id, c.name
QUALIFY place <= 5
ORDER BY place

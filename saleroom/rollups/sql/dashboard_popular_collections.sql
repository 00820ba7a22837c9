SELECT row_number() OVER (ORDER BY count(*) DESC, c.id)::INT AS place, c.id AS collection_id, c.slug, count(*) AS volume
FROM nft_sales s
JOIN collections c ON s.collection_id = c.id
WHERE s.payment_symbol = 'ETH'
  AND s.time >= TIMESTAMPTZ '2021-09-01 00:00:00+00' AND s.time < TIMESTAMPTZ '2021-10-13 00:00:00+00'
GROUP BY c.id, c.slug
QUALIFY place <= 30
ORDER BY place

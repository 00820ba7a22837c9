SELECT row_number() OVER (ORDER BY s.total_price DESC NULLS FIRST, s.id, s.time)::INT AS place,
       a.url, s.total_price, CASE WHEN json_valid(a.details) THEN a.details ->> '$.image_url' END AS image_url
FROM nft_sales s
JOIN assets a ON s.asset_id = a.id
WHERE s.payment_symbol = 'ETH' AND s.time > TIMESTAMPTZ '2021-07-13 00:00:00+00'
QUALIFY place <= 5
ORDER BY place

SELECT time_bucket(INTERVAL 7 DAY, s.time AT TIME ZONE 'UTC') AS bucket, s.total_price AS price_paid,
       CASE WHEN s.total_price IS NOT NULL THEN a.id END AS asset_id,
       CASE WHEN s.total_price IS NOT NULL THEN a.url END AS url
FROM nft_sales s
JOIN assets a ON s.asset_id = a.id
WHERE s.payment_symbol = 'ETH' AND s.time > TIMESTAMPTZ '2021-09-13 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY s.total_price DESC NULLS LAST, s.id DESC, s.time DESC) = 1
ORDER BY bucket DESC

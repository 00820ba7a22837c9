WITH recent AS (SELECT * FROM nft_sales WHERE time > TIMESTAMPTZ '2021-09-13 00:00:00+00'),
busiest AS (SELECT asset_id FROM recent GROUP BY ALL ORDER BY count(*) DESC, asset_id NULLS LAST LIMIT 1)
SELECT a.name AS nft, a.url AS nft_url, time_bucket(INTERVAL 1 DAY, s.time AT TIME ZONE 'UTC') AS bucket,
       last(s.total_price ORDER BY s.time, s.id) AS price
FROM busiest
JOIN recent s USING (asset_id)
JOIN assets a ON s.asset_id = a.id
WHERE s.payment_symbol = 'ETH'
GROUP BY ALL
ORDER BY bucket DESC

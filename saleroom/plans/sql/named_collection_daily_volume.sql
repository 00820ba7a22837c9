SELECT time_bucket(INTERVAL 1 DAY, time AT TIME ZONE 'UTC') AS bucket, count(*) AS total_volume,
       sum(total_price) AS total_volume_eth, count(DISTINCT asset_id) AS count_nfts
FROM nft_sales
WHERE payment_symbol = 'ETH' AND collection_id IN (SELECT id FROM collections WHERE name = 'Moss Lanterns')
GROUP BY ALL
ORDER BY bucket DESC

SELECT time_bucket(INTERVAL 7 DAY, time AT TIME ZONE 'UTC') AS bucket, asset_id,
       first(total_price ORDER BY time, id) AS open_price, last(total_price ORDER BY time, id) AS close_price,
       min(total_price) AS low_price, max(total_price) AS high_price, count(*) AS volume
FROM nft_sales
WHERE payment_symbol = 'ETH'
GROUP BY ALL
HAVING volume > 100
ORDER BY bucket, asset_id NULLS FIRST

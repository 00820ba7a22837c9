SELECT time_bucket(INTERVAL 7 DAY, time AT TIME ZONE 'UTC') AS bucket, asset_id, count(*) AS volume,
       count(DISTINCT time_bucket(INTERVAL 1 DAY, time AT TIME ZONE 'UTC'))::INT AS active_days,
       first(total_price ORDER BY time, id) AS open_price, max(total_price) AS high_price,
       min(total_price) AS low_price, last(total_price ORDER BY time, id) AS close_price,
       avg(total_price) AS mean_price, sum(total_price) AS volume_eth
FROM nft_sales
WHERE payment_symbol = 'ETH'
GROUP BY bucket, asset_id
HAVING volume > 1

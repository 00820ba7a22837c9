-- The daily asset candles of a relation counted_sales.
-- median_price lists the prices whose median the rollup estimates.
SELECT time_bucket(INTERVAL 1 DAY, time AT TIME ZONE 'UTC') AS bucket, asset_id, collection_id,
       avg(total_price) AS mean_price, list(total_price) AS median_price,
       count(*) AS volume, sum(total_price) AS volume_eth,
       first(total_price ORDER BY time, id) AS open_price, max(total_price) AS high_price,
       min(total_price) AS low_price, last(total_price ORDER BY time, id) AS close_price
FROM counted_sales
GROUP BY ALL
HAVING volume > 1

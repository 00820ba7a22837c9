-- The daily collection rollup of a relation counted_sales.
-- median_price lists the prices whose median the rollup estimates.
SELECT collection_id, time_bucket(INTERVAL 1 DAY, time AT TIME ZONE 'UTC') AS bucket,
       avg(total_price) AS mean_price, list(total_price) AS median_price,
       count(*) AS volume, sum(total_price) AS volume_eth,
       last(asset_id ORDER BY total_price, id, time) FILTER (total_price IS NOT NULL) AS most_expensive_nft_id,
       max(total_price) AS max_price
FROM counted_sales
GROUP BY ALL

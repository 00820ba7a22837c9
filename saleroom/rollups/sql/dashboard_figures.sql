-- The dashboard's figures for buckets of $days days, with exact counts where the rollup estimates.
-- median_price lists the prices whose median the rollup estimates.
SELECT time_bucket(to_days($days), time AT TIME ZONE 'UTC') AS bucket, collection_id,
       count(*) AS volume, sum(total_price) AS volume_eth, max(total_price) AS max_price,
       list(total_price) AS median_price,
       count(DISTINCT seller_account) AS seller_count, count(DISTINCT winner_account) AS winner_count
FROM nft_sales
WHERE payment_symbol = 'ETH'
GROUP BY ALL

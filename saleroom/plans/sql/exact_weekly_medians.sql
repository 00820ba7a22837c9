SELECT time_bucket(INTERVAL 7 DAY, time AT TIME ZONE 'UTC') AS bucket, collection_id,
       count(total_price) AS priced_count, median(total_price) AS median_price,
       count(DISTINCT seller_account) AS seller_count, count(DISTINCT winner_account) AS winner_count
FROM nft_sales
WHERE payment_symbol = 'ETH'
GROUP BY ALL

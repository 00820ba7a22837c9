WITH new_sales AS (
    SELECT * FROM (
        SELECT * FROM sale_feed QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY arrival_id) = 1
    ) ANTI JOIN nft_sales USING (id, time)
),
sales AS (
    SELECT *, time_bucket(INTERVAL 1 DAY, time AT TIME ZONE 'UTC') AS bucket,
           arrived_at AT TIME ZONE 'UTC' >= bucket + INTERVAL 48 HOUR AS missed
    FROM (SELECT * FROM nft_sales UNION ALL BY NAME SELECT * FROM new_sales)
    WHERE payment_symbol = 'ETH'
)
SELECT bucket, collection_id, count(*) FILTER (missed) AS missed_volume,
       sum(total_price) FILTER (missed) AS missed_eth, count(*) AS true_volume
FROM sales
GROUP BY bucket, collection_id
HAVING missed_volume > 0

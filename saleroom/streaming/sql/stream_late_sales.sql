WITH first_arrivals AS (
    SELECT *, time_bucket(INTERVAL 1 DAY, time AT TIME ZONE 'UTC') AS bucket,
           arrived_at AT TIME ZONE 'UTC' >= bucket + INTERVAL 48 HOUR AS late
    FROM sale_feed
    QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY arrival_id) = 1
)
SELECT bucket, collection_id, count(*) FILTER (NOT late) AS volume,
       sum(total_price) FILTER (NOT late) AS volume_eth, count(*) FILTER (late) AS late_count
FROM first_arrivals
WHERE payment_symbol = 'ETH'
GROUP BY bucket, collection_id

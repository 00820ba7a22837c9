WITH days AS (
    SELECT time_bucket(INTERVAL 1 DAY, time AT TIME ZONE 'UTC') AS bucket, asset_id,
           first(total_price ORDER BY time, id) AS open_price, last(total_price ORDER BY time, id) AS close_price,
           max(total_price) - min(total_price) AS intraday_max_change
    FROM nft_sales
    WHERE payment_symbol = 'ETH' AND time > TIMESTAMPTZ '2021-04-13 00:00:00+00'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY intraday_max_change DESC NULLS FIRST, asset_id, bucket)::INT AS place,
       bucket, asset_id, a.name AS nft, a.url, open_price, close_price, intraday_max_change
FROM days
JOIN assets a ON days.asset_id = a.id
QUALIFY place <= 5
ORDER BY place

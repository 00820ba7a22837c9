SELECT time_bucket(INTERVAL 7 DAY, time AT TIME ZONE 'UTC') AS bucket, count(*) AS volume
FROM nft_sales
WHERE time > TIMESTAMPTZ '2021-07-13 00:00:00+00'
GROUP BY bucket
ORDER BY bucket DESC

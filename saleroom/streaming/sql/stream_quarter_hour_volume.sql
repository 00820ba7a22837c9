SELECT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS bucket, count(*) AS volume
FROM (SELECT DISTINCT id, time FROM sale_feed)
GROUP BY bucket

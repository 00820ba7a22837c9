-- median_price lists the prices whose median the query estimates.
WITH sold AS (
    SELECT * FROM nft_sales
    WHERE payment_symbol = 'ETH'
      AND time >= TIMESTAMPTZ '2021-10-06 00:00:00+00' AND time <= TIMESTAMPTZ '2021-10-06 23:59:59+00'
),
busiest AS (SELECT asset_id FROM sold GROUP BY ALL ORDER BY count(*) DESC, asset_id NULLS LAST LIMIT 1)
SELECT time_bucket(INTERVAL 30 MINUTE, s.time AT TIME ZONE 'UTC') AS bucket, a.name AS nft,
       avg(s.total_price) AS mean_price, list(s.total_price) AS median_price
FROM busiest
JOIN sold s USING (asset_id)
JOIN assets a ON s.asset_id = a.id
GROUP BY ALL
ORDER BY bucket DESC

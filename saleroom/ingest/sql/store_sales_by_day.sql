SELECT * REPLACE (time AT TIME ZONE 'UTC' AS time) FROM nft_sales
WHERE time >= TIMESTAMPTZ '2021-10-01 00:00:00+00' AND time <= TIMESTAMPTZ '2021-10-06 23:59:59+00'

WITH added AS (
    SELECT *, arrived_at >= TIMESTAMPTZ '2021-10-17 00:00:00+00' AS is_unstreamed
    FROM sale_feed ANTI JOIN nft_sales USING (id, time)
    QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY is_unstreamed, arrival_id) = 1
), counted AS (
    SELECT stage, s.collection_id, time_bucket(INTERVAL 1 DAY, s.time AT TIME ZONE 'UTC') AS bucket, c.slug, total_price
    FROM (SELECT * FROM nft_sales UNION ALL BY NAME SELECT * FROM added) s
    JOIN (VALUES ('streamed'), ('realtime')) stages (stage)
      ON is_unstreamed IS NOT TRUE OR stage = 'realtime' AND s.time >= TIMESTAMPTZ '2021-10-17 00:00:00+00'
    JOIN collections c ON s.collection_id = c.id
    WHERE payment_symbol = 'ETH'
)
SELECT stage, 'series' AS report, collection_id, bucket, slug, count(*) AS volume, sum(total_price) AS volume_eth
FROM counted
WHERE slug IN ('moss-lanterns', 'tin-herons')
GROUP BY ALL
UNION ALL
SELECT stage, 'ranking', collection_id, NULL, slug, count(*), sum(total_price)
FROM counted
GROUP BY ALL

WITH leaders AS (
    SELECT collection_id FROM nft_sales GROUP BY ALL ORDER BY count(*) DESC, collection_id NULLS LAST LIMIT 5
)
SELECT time_bucket(INTERVAL 1 DAY, s.time AT TIME ZONE 'UTC') AS bucket,
       c.name AS collection_name, c.url AS collection_url,
       count(*) AS trade_count, sum(s.total_price) AS total_volume_eth, count(DISTINCT s.asset_id) AS count_nfts
FROM leaders
JOIN nft_sales s USING (collection_id)
JOIN collections c ON s.collection_id = c.id
WHERE s.time > TIMESTAMPTZ '2021-09-13 00:00:00+00'
GROUP BY ALL
ORDER BY bucket DESC, collection_name NULLS FIRST, collection_url NULLS FIRST

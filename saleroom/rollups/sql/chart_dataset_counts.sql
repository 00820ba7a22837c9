WITH sales AS (SELECT *, time_bucket(INTERVAL 1 DAY, time AT TIME ZONE 'UTC') AS bucket FROM nft_sales),
charted AS (
    SELECT 'assets' AS dataset, bucket, asset_id, collection_id FROM sales
    WHERE payment_symbol = 'ETH'
    GROUP BY bucket, asset_id, collection_id
    HAVING count(*) > 1
    UNION ALL
    SELECT 'collections', bucket, asset_id, collection_id FROM sales
    WHERE total_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bucket, collection_id ORDER BY total_price DESC, id DESC, time DESC) = 1
)
SELECT dataset, bucket, count(*) AS row_count
FROM charted
WHERE asset_id IN (SELECT id FROM assets) AND collection_id IN (SELECT id FROM collections)
GROUP BY dataset, bucket

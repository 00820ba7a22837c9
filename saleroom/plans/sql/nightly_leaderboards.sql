WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2021-10-14', TIMESTAMP '2021-10-20', INTERVAL 1 DAY)) AS run_time
), offered AS (
    SELECT *, greatest(date_trunc('day', arrived_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY, '2021-10-14') AS stored_by
    FROM sale_feed ANTI JOIN nft_sales USING (id, time)
    QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY stored_by, arrival_id) = 1
), counted AS (
    SELECT run_time, s.time AT TIME ZONE 'UTC' AS sold, s.asset_id, s.collection_id, c.name AS collection_name
    FROM (SELECT * FROM nft_sales UNION ALL BY NAME SELECT * FROM offered) s
    JOIN runs ON stored_by IS NULL OR stored_by <= run_time
    JOIN collections c ON s.collection_id = c.id
), boards AS (
    SELECT run_time, 'assets' AS board, 10 AS places, asset_id AS item_id, collection_name,
           count(*) AS sale_count, count(DISTINCT asset_id) AS nft_count
    FROM counted
    WHERE sold > run_time - INTERVAL 14 DAY AND asset_id IN (SELECT id FROM assets)
    GROUP BY ALL
    UNION ALL
    SELECT run_time, 'collections', 5, collection_id, collection_name, count(*), count(DISTINCT asset_id)
    FROM counted
    WHERE sold > run_time - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT run_time, board,
       row_number() OVER (
           PARTITION BY run_time, board ORDER BY sale_count DESC, item_id, collection_name NULLS LAST
       )::INT AS place,
       item_id, collection_name, sale_count, nft_count
FROM boards
QUALIFY place <= places

-- Counts are exact where the page estimates, and median_price lists the prices whose median it estimates.
WITH sales AS (
    SELECT s.* REPLACE (s.time AT TIME ZONE 'UTC' AS time), c.slug
    FROM nft_sales s JOIN collections c ON s.collection_id = c.id
    WHERE payment_symbol = 'ETH'
), choices AS (
    SELECT 'choices' AS panel, row_number() OVER (ORDER BY count(*) DESC, collection_id)::INT AS place,
           collection_id, slug, count(*) AS volume
    FROM sales
    WHERE time::DATE BETWEEN '2021-01-01' AND '2021-09-30'
    GROUP BY collection_id, slug
    QUALIFY place <= 30
), series AS (
    SELECT 'series' AS panel, collection_id, slug, time, count(*) AS volume, sum(total_price) AS volume_eth,
           max(total_price) AS max_price, list(total_price) AS median_price,
           count(DISTINCT seller_account) AS seller_count, count(DISTINCT winner_account) AS winner_count
    FROM (SELECT * REPLACE (time_bucket(INTERVAL 7 DAY, time) AS time) FROM sales)
    WHERE slug IN ('moss-lanterns', 'paper-tides') AND time BETWEEN '2021-01-01' AND '2021-09-30'
    GROUP BY ALL
), items AS (
    SELECT 'items' AS panel,
           row_number() OVER (
               ORDER BY max(total_price) DESC NULLS FIRST, asset_id, time, s.collection_id
           )::INT AS place,
           s.collection_id, slug, time, asset_id, a.name, max(total_price) AS max_price
    FROM sales s JOIN assets a ON asset_id = a.id
    WHERE slug = 'moss-lanterns' AND time <= '2021-09-30'
    GROUP BY s.collection_id, slug, time, asset_id, a.name
    QUALIFY place <= 5
)
SELECT panel, place, collection_id, slug, time, asset_id, name, volume, volume_eth, max_price, median_price,
       seller_count, winner_count
FROM (FROM choices UNION ALL BY NAME FROM series UNION ALL BY NAME FROM items)

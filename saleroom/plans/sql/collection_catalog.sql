SELECT c.id AS collection_id, c.slug, c.name,
       c.profile ->> '$.image_url' AS image_url,
       c.profile ->> '$.external_url' AS web_url,
       c.profile ->> '$.created_date' AS created_date,
       (SELECT count(*) FROM assets WHERE collection_id = c.id) AS asset_count,
       (SELECT count(*) FROM nft_sales WHERE collection_id = c.id) AS sale_count,
       (SELECT min(time) AT TIME ZONE 'UTC' FROM nft_sales WHERE collection_id = c.id) AS first_sale,
       (SELECT max(time) AT TIME ZONE 'UTC' FROM nft_sales WHERE collection_id = c.id) AS last_sale,
       (SELECT sum(total_price) FROM nft_sales WHERE collection_id = c.id AND payment_symbol = 'ETH') AS volume_eth
FROM (SELECT *, CASE WHEN json_valid(details) THEN details END AS profile FROM collections) c

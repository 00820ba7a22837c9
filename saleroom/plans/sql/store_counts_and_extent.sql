SELECT 'nft_sales' AS table_name, count(*) AS row_count,
       min(time) AT TIME ZONE 'UTC' AS min_time, max(time) AT TIME ZONE 'UTC' AS max_time
FROM nft_sales
UNION ALL SELECT 'assets', count(*), NULL, NULL FROM assets
UNION ALL SELECT 'collections', count(*), NULL, NULL FROM collections
UNION ALL SELECT 'accounts', count(*), NULL, NULL FROM accounts

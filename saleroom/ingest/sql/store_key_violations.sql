WITH unique_values AS (
    SELECT 'accounts' AS table_name, * FROM (SELECT id::VARCHAR AS id, address FROM accounts)
        UNPIVOT (value FOR key_columns IN (id, address))
    UNION ALL
    SELECT 'collections', * FROM (SELECT id::VARCHAR AS id, slug FROM collections)
        UNPIVOT (value FOR key_columns IN (id, slug))
    UNION ALL
    SELECT 'assets', * FROM (SELECT id::VARCHAR AS id, url FROM assets) UNPIVOT (value FOR key_columns IN (id, url))
    UNION ALL
    SELECT 'nft_sales', 'id, time', id || ' ' || epoch_us(time) FROM nft_sales
),
foreign_values AS (
    SELECT 'assets' AS table_name, key_columns, value FROM assets
        UNPIVOT (value FOR key_columns IN (collection_id, owner_id))
    UNION ALL
    SELECT 'nft_sales', key_columns, value FROM nft_sales UNPIVOT (
        value FOR key_columns IN (asset_id, collection_id, seller_account, from_account, to_account, winner_account)
    )
)
SELECT table_name, 'unique' AS key_kind, key_columns,
       count(*) AS checked_rows, count(*) - count(DISTINCT value) AS violations
FROM unique_values
GROUP BY table_name, key_columns
UNION ALL
SELECT table_name, 'foreign', key_columns, count(*), count(*) FILTER (
    CASE key_columns
        WHEN 'asset_id' THEN value NOT IN (SELECT id FROM assets)
        WHEN 'collection_id' THEN value NOT IN (SELECT id FROM collections)
        ELSE value NOT IN (SELECT id FROM accounts)
    END
)
FROM foreign_values
GROUP BY table_name, key_columns

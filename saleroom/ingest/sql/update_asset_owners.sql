WITH last_purchases AS (
    SELECT * FROM nft_sales
    WHERE winner_account IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY time DESC, id DESC) = 1
)
SELECT a.id AS asset_id, a.owner_id AS old_owner_id, s.winner_account AS new_owner_id, s.time AS since
FROM assets a
JOIN last_purchases s ON s.asset_id = a.id
WHERE a.owner_id IS DISTINCT FROM s.winner_account

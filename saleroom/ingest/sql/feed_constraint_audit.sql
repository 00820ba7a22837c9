WITH breaches AS (
    SELECT arrival_id, 'already_stored' AS rule, id, time FROM sale_feed SEMI JOIN nft_sales USING (id, time)
    UNION
    SELECT arrival_id, 'repeat_in_feed', id, time FROM sale_feed
    QUALIFY arrival_id > min(arrival_id) OVER (PARTITION BY id, time)
    UNION
    SELECT arrival_id, 'unknown_asset', id, time FROM sale_feed
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT id FROM assets)
    UNION
    SELECT arrival_id, 'unknown_collection', id, time FROM sale_feed
    WHERE collection_id IS NOT NULL AND collection_id NOT IN (SELECT id FROM collections)
    UNION
    SELECT arrival_id, 'unknown_account', id, time
    FROM (SELECT *, unnest([seller_account, from_account, to_account, winner_account]) AS account FROM sale_feed)
    WHERE account IS NOT NULL AND account NOT IN (SELECT id FROM accounts)
    UNION
    SELECT f.arrival_id, 'collection_mismatch', f.id, f.time FROM sale_feed f JOIN assets a ON f.asset_id = a.id
    WHERE a.collection_id IS DISTINCT FROM f.collection_id
)
SELECT arrival_id, rule, id, time AT TIME ZONE 'UTC' AS time FROM breaches

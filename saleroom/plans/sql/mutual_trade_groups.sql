WITH RECURSIVE handovers AS (
    SELECT DISTINCT asset_id, seller_account AS one, winner_account AS other
    FROM nft_sales
    WHERE seller_account <> winner_account
),
links AS (
    SELECT DISTINCT there.one, there.other
    FROM handovers there
    JOIN handovers back ON there.asset_id = back.asset_id AND there.one = back.other AND there.other = back.one
),
reached(account_id, other) AS (
    SELECT one, one FROM links
    UNION
    SELECT reached.account_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT account_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = account_id) AS link_count
FROM reached
GROUP BY account_id

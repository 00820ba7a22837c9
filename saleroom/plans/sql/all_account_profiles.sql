WITH recent AS (SELECT * FROM nft_sales WHERE payment_symbol = 'ETH' AND time > TIMESTAMPTZ '2021-07-13 00:00:00+00'),
trades AS (SELECT seller_account AS party, * FROM recent UNION SELECT winner_account, * FROM recent)
SELECT a.id AS account_id, a.address, count(s.id) AS trade_count,
       count(DISTINCT s.asset_id) AS nft_count, count(DISTINCT s.collection_id) AS collection_count,
       count(*) FILTER (s.seller_account = a.id) AS sale_count, count(*) FILTER (s.winner_account = a.id) AS buy_count,
       sum(s.total_price) AS total_volume_eth, avg(s.total_price) AS avg_price,
       min(s.total_price) AS min_price, max(s.total_price) AS max_price
FROM accounts a
LEFT JOIN trades s ON s.party = a.id
GROUP BY a.id, a.address

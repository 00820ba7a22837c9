SELECT count(s.id) AS trade_count,
       count(DISTINCT s.asset_id) AS nft_count, count(DISTINCT s.collection_id) AS collection_count,
       count(*) FILTER (s.seller_account = a.id) AS sale_count, count(*) FILTER (s.winner_account = a.id) AS buy_count,
       sum(s.total_price) AS total_volume_eth, avg(s.total_price) AS avg_price,
       min(s.total_price) AS min_price, max(s.total_price) AS max_price
FROM accounts a
JOIN nft_sales s ON a.id IN (s.seller_account, s.winner_account)
WHERE a.address = '0xabababababababababababababababababab0001'
  AND s.payment_symbol = 'ETH' AND s.time > TIMESTAMPTZ '2021-07-13 00:00:00+00'

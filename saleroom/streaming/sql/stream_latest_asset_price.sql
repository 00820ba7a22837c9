SELECT a.id AS asset_id, a.name AS nft, max(s.time) AT TIME ZONE 'UTC' AS last_time,
       last(s.total_price ORDER BY s.time, s.id) AS last_price, count(*) AS sale_count
FROM nft_sales s
JOIN assets a ON s.asset_id = a.id
WHERE s.payment_symbol = 'ETH'
GROUP BY a.id, a.name

SELECT s.id, s.time AT TIME ZONE 'UTC' AS time, s.payment_symbol, s.total_price,
       a.name AS asset_name, c.slug AS collection_slug,
       seller.address AS seller_address, seller.user_name AS seller_name,
       sender.address AS from_address, receiver.address AS to_address,
       winner.address AS winner_address, winner.user_name AS winner_name
FROM nft_sales s
LEFT JOIN assets a ON s.asset_id = a.id
LEFT JOIN collections c ON s.collection_id = c.id
LEFT JOIN accounts seller ON s.seller_account = seller.id
LEFT JOIN accounts sender ON s.from_account = sender.id
LEFT JOIN accounts receiver ON s.to_account = receiver.id
LEFT JOIN accounts winner ON s.winner_account = winner.id

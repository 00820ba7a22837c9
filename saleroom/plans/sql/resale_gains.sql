WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY time, id) AS turn FROM nft_sales
)
SELECT sold.id, sold.time AT TIME ZONE 'UTC' AS time, sold.asset_id,
       sold.seller_account AS account_id, bought.time AT TIME ZONE 'UTC' AS bought_at,
       bought.total_price AS buy_price, sold.total_price AS sell_price, sold.total_price - bought.total_price AS gain
FROM numbered sold
JOIN numbered bought ON sold.asset_id = bought.asset_id AND sold.turn = bought.turn + 1
WHERE sold.seller_account = bought.winner_account
  AND sold.payment_symbol = 'ETH' AND sold.total_price IS NOT NULL
  AND bought.payment_symbol = 'ETH' AND bought.total_price IS NOT NULL

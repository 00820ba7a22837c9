-- Exact counts where the query estimates.
SELECT collection_id, count(*) AS volume,
       count(DISTINCT seller_account) AS seller_count, count(DISTINCT winner_account) AS winner_count,
       list_unique(list(seller_account) || list(winner_account))::BIGINT AS trader_count
FROM nft_sales
WHERE payment_symbol = 'ETH'
  AND time >= TIMESTAMPTZ '2021-09-01 00:00:00+00' AND time < TIMESTAMPTZ '2021-10-13 00:00:00+00'
GROUP BY collection_id

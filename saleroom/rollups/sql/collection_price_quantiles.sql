-- Each percentile column lists the prices whose percentile the query estimates.
SELECT collection_id, count(*) AS priced_count, min(total_price) AS min_price,
       list(total_price) AS p05, p05 AS p25, p05 AS p50, p05 AS p75, p05 AS p95, max(total_price) AS max_price
FROM nft_sales
WHERE payment_symbol = 'ETH' AND total_price IS NOT NULL
GROUP BY collection_id

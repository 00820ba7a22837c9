SELECT payment_symbol, count(*) AS sale_count
FROM nft_sales
GROUP BY payment_symbol
ORDER BY sale_count DESC, payment_symbol NULLS LAST

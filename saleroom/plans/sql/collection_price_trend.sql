WITH points AS (
    SELECT collection_id, ln(total_price) AS log_price,
           (epoch_us(time) - max(epoch_us(time)) OVER (PARTITION BY collection_id)) / 86400e6 AS day
    FROM nft_sales
    WHERE payment_symbol = 'ETH' AND total_price > 0 AND isfinite(total_price) AND collection_id IS NOT NULL
)
SELECT collection_id, count(*) AS sale_count,
       exp(regr_slope(log_price, day)) AS daily_factor, exp(regr_intercept(log_price, day)) AS trend_price
FROM points
GROUP BY collection_id
HAVING count(*) >= 10 AND min(day) <= -7

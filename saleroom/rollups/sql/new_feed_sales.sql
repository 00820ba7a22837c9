-- The feed's first arrival of each sale that is not stored.
SELECT * FROM (
    SELECT * FROM sale_feed QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY arrival_id) = 1
) ANTI JOIN nft_sales USING (id, time)

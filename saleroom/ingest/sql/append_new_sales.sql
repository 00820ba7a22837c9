WITH new_sales AS (
    SELECT * FROM (
        SELECT * FROM sale_feed QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY arrival_id) = 1
    ) ANTI JOIN nft_sales USING (id, time)
)
SELECT * EXCLUDE (arrival_id, arrived_at) REPLACE (time AT TIME ZONE 'UTC' AS time), arrival_id FROM new_sales

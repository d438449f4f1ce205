-- Transaction ids landed more than once, with how many distinct versions
-- (all columns compared, NULLs equal) and files they came in.
WITH versions AS (
    SELECT transaction_id, source_file, timezone('UTC', landed_at) AS landed_at, count(*) AS copies
    FROM pos_transactions
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id, opportunity_name, product_id, store_id, quantity, selling_price, discount_amount,
             transaction_timestamp, payment_mode, sales_channel, promo_code, source_file, landed_at
)
SELECT transaction_id, CAST(sum(copies) AS BIGINT) AS occurrences, count(*) AS distinct_versions,
       count(DISTINCT source_file) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM versions
GROUP BY 1
HAVING sum(copies) > 1

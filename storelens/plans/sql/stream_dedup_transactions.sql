-- The earliest-landed row of every non-NULL transaction id.
SELECT transaction_id, opportunity_name, product_id, store_id, quantity, selling_price, discount_amount,
       transaction_timestamp, payment_mode, sales_channel, promo_code, source_file,
       timezone('UTC', landed_at) AS landed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at) AS r
    FROM pos_transactions
    WHERE transaction_id IS NOT NULL
)
WHERE r = 1

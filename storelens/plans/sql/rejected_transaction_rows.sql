-- Bronze sale lines with the first reason they are dropped or lose a value.
SELECT * FROM (
    SELECT transaction_id, opportunity_name, product_id, store_id, quantity, selling_price, discount_amount,
           transaction_timestamp, payment_mode, sales_channel, promo_code, source_file,
           timezone('UTC', landed_at) AS landed_at,
           CASE
               WHEN transaction_id IS NULL OR product_id IS NULL OR store_id IS NULL THEN 'missing_key'
               WHEN quantity IS NOT NULL AND (NOT regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+')
                    OR TRY_CAST(trim(quantity, ' ') AS INTEGER) IS NULL) THEN 'bad_quantity'
               WHEN selling_price IS NOT NULL AND (NOT regexp_full_match(selling_price, '[+-]?[0-9]+(\.[0-9]+)?')
                    OR TRY_CAST(selling_price AS DECIMAL(12,2)) IS NULL) THEN 'bad_selling_price'
               WHEN discount_amount IS NOT NULL AND (NOT regexp_full_match(discount_amount, '[+-]?[0-9]+(\.[0-9]+)?')
                    OR TRY_CAST(discount_amount AS DECIMAL(12,2)) IS NULL) THEN 'bad_discount'
               WHEN transaction_timestamp IS NOT NULL AND (
                    NOT regexp_full_match(transaction_timestamp,
                        '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}\.[0-9]{2}\.[0-9]{2} [AaPp][Mm]')
                    OR try_strptime(transaction_timestamp, '%d-%b-%Y %I.%M.%S %p') IS NULL) THEN 'bad_timestamp'
           END AS reason
    FROM pos_transactions
)
WHERE reason IS NOT NULL

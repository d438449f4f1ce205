-- Silver sale lines: typed values, gross and net amounts. Text that is not a
-- whole number, a plain decimal or a dd-MMM-yyyy hh.mm.ss AM/PM time is NULL.
SELECT *,
       quantity * selling_price AS gross_amount,
       quantity * selling_price - discount_amount AS net_amount
FROM (
    SELECT
        transaction_id,
        opportunity_name,
        product_id,
        store_id,
        CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(selling_price, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(selling_price AS DECIMAL(12,2)) END AS selling_price,
        CASE WHEN regexp_full_match(discount_amount, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(discount_amount AS DECIMAL(12,2)) END AS discount_amount,
        CASE WHEN regexp_full_match(transaction_timestamp,
                                    '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}\.[0-9]{2}\.[0-9]{2} [AaPp][Mm]')
             THEN try_strptime(transaction_timestamp, '%d-%b-%Y %I.%M.%S %p') END AS transaction_timestamp,
        payment_mode,
        sales_channel,
        promo_code,
        source_file,
        timezone('UTC', landed_at) AS landed_at
    FROM pos_transactions
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
)

-- Types of the file columns after each monthly load, where a load set or widened them.
WITH cells AS (
    SELECT strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS load_month, unnest([
        {'column_name': 'transaction_id', 'value': transaction_id},
        {'column_name': 'opportunity_name', 'value': opportunity_name},
        {'column_name': 'product_id', 'value': product_id},
        {'column_name': 'store_id', 'value': store_id},
        {'column_name': 'quantity', 'value': quantity},
        {'column_name': 'selling_price', 'value': selling_price},
        {'column_name': 'discount_amount', 'value': discount_amount},
        {'column_name': 'transaction_timestamp', 'value': transaction_timestamp},
        {'column_name': 'payment_mode', 'value': payment_mode},
        {'column_name': 'sales_channel', 'value': sales_channel},
        {'column_name': 'promo_code', 'value': promo_code}], recursive := true)
    FROM pos_transactions
),
loads AS (
    SELECT load_month, column_name, count(*) FILTER (trim(value, ' ') <> '') AS held,
           count(*) FILTER (regexp_full_match(trim(value, ' '), '[+-]?[0-9]+')) AS integers,
           count(*) FILTER (regexp_full_match(trim(value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS decimals,
           count(*) FILTER (regexp_full_match(value, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}\.[0-9]{2}\.[0-9]{2} [AaPp][Mm]')
                            AND try_strptime(value, '%d-%b-%Y %I.%M.%S %p') IS NOT NULL) AS timestamps
    FROM cells GROUP BY 1, 2
),
so_far AS (
    SELECT load_month, column_name, held, integers, decimals, timestamps,
           sum(held) OVER w AS all_held, sum(integers) OVER w AS all_integers, sum(decimals) OVER w AS all_decimals, sum(timestamps) OVER w AS all_timestamps
    FROM loads WINDOW w AS (PARTITION BY column_name ORDER BY load_month)
),
typed AS (
    SELECT *, CASE WHEN all_held = 0 THEN NULL WHEN all_integers = all_held THEN 'integer' WHEN all_decimals = all_held THEN 'decimal'
                   WHEN all_timestamps = all_held THEN 'timestamp' ELSE 'string' END AS value_type
    FROM so_far
),
changes AS (
    SELECT *, lag(value_type) OVER (PARTITION BY column_name ORDER BY load_month) AS previous_type FROM typed
)
SELECT load_month, column_name, previous_type, value_type,
       CAST(CASE previous_type WHEN 'integer' THEN held - integers WHEN 'decimal' THEN held - decimals WHEN 'timestamp' THEN held - timestamps END AS BIGINT) AS misfit_rows
FROM changes WHERE value_type IS DISTINCT FROM previous_type

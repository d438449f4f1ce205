-- Per UTC landing day: rows, rows landed more than 24 hours after the sale,
-- rows without a sale time, and the greatest lateness in hours.
SELECT CAST(landed_at AS DATE) AS landed_date,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(transaction_timestamp) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE transaction_timestamp IS NULL) AS unparsed_rows,
       max((epoch_us(landed_at) - epoch_us(transaction_timestamp)) / 3600000000.0) AS max_lateness_hours
FROM silver_transactions
GROUP BY 1

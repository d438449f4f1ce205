-- Active customer ids numbered from 0 in ascending (byte / code point) order.
SELECT CAST(row_number() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS ordinal, customer_id
FROM dim_customer

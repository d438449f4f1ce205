-- All sales metrics over the 30 days up to 2026-06-30: revenue, gross revenue, discount, units, rows,
-- average order and transaction value and discount rate.
SELECT
    CAST(sum(f.net_amount) AS DECIMAL(34,2)) AS revenue,
    CAST(sum(f.gross_amount) AS DECIMAL(33,2)) AS gross_revenue,
    CAST(sum(f.discount_amount) AS DECIMAL(22,2)) AS total_discount,
    CAST(sum(f.quantity) AS BIGINT) AS units_sold,
    count(*) AS transaction_count,
    CAST(sum(f.net_amount) AS DOUBLE) / nullif(count(*), 0) AS average_order_value,
    CAST(sum(f.net_amount) AS DOUBLE) / nullif(count(DISTINCT f.transaction_id), 0) AS average_transaction_value,
    CAST(sum(f.discount_amount) AS DOUBLE) / nullif(CAST(sum(f.gross_amount) AS DOUBLE), 0) AS discount_rate
FROM fact_sales f
WHERE f.transaction_date > DATE '2026-05-31' AND f.transaction_date <= DATE '2026-06-30'

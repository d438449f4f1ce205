-- All sales metrics per (channel, payment mode), with each pair's share of
-- total revenue.
WITH pairs AS (
SELECT
    f.sales_channel AS sales_channel,
    f.payment_mode AS payment_mode,
    CAST(sum(f.net_amount) AS DECIMAL(34,2)) AS revenue,
    CAST(sum(f.gross_amount) AS DECIMAL(33,2)) AS gross_revenue,
    CAST(sum(f.discount_amount) AS DECIMAL(22,2)) AS total_discount,
    CAST(sum(f.quantity) AS BIGINT) AS units_sold,
    count(*) AS transaction_count,
    CAST(sum(f.net_amount) AS DOUBLE) / nullif(count(*), 0) AS average_order_value,
    CAST(sum(f.net_amount) AS DOUBLE) / nullif(count(DISTINCT f.transaction_id), 0) AS average_transaction_value,
    CAST(sum(f.discount_amount) AS DOUBLE) / nullif(CAST(sum(f.gross_amount) AS DOUBLE), 0) AS discount_rate
FROM fact_sales f
GROUP BY 1, 2
)
SELECT sales_channel, payment_mode,
    CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share,
    revenue, gross_revenue, total_discount, units_sold, transaction_count,
    average_order_value, average_transaction_value, discount_rate
FROM pairs

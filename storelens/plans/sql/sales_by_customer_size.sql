-- All sales metrics by customer revenue and headcount band: revenue, gross revenue, discount, units, rows,
-- average order and transaction value and discount rate.
SELECT
    CASE WHEN c.annual_revenue IS NULL THEN 'Unknown' WHEN c.annual_revenue > 1000000 THEN 'Over 1M' ELSE 'Up to 1M' END AS revenue_band,
    CASE WHEN c.number_of_employees IS NULL THEN 'Unknown' WHEN c.number_of_employees > 500 THEN 'Over 500' ELSE 'Up to 500' END AS headcount_band,
    CAST(sum(f.net_amount) AS DECIMAL(34,2)) AS revenue,
    CAST(sum(f.gross_amount) AS DECIMAL(33,2)) AS gross_revenue,
    CAST(sum(f.discount_amount) AS DECIMAL(22,2)) AS total_discount,
    CAST(sum(f.quantity) AS BIGINT) AS units_sold,
    count(*) AS transaction_count,
    CAST(sum(f.net_amount) AS DOUBLE) / nullif(count(*), 0) AS average_order_value,
    CAST(sum(f.net_amount) AS DOUBLE) / nullif(count(DISTINCT f.transaction_id), 0) AS average_transaction_value,
    CAST(sum(f.discount_amount) AS DOUBLE) / nullif(CAST(sum(f.gross_amount) AS DOUBLE), 0) AS discount_rate
FROM fact_sales f
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1, 2

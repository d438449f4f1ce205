-- Revenue, units and rows for every subset of the five metric dimensions;
-- rollup_mask flags rolled-up dimensions (16 category .. 1 year month).
SELECT p.category AS product_category, c.customer_type AS customer_type,
       f.sales_channel AS sales_channel, f.payment_mode AS payment_mode, cal.year_month AS year_month,
       CAST(grouping(p.category, c.customer_type, f.sales_channel, f.payment_mode, cal.year_month) AS INTEGER) AS rollup_mask,
       CAST(sum(f.net_amount) AS DECIMAL(34,2)) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       count(*) AS transaction_count
FROM fact_sales f
LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_calendar cal ON f.transaction_date = cal.date
GROUP BY CUBE (p.category, c.customer_type, f.sales_channel, f.payment_mode, cal.year_month)

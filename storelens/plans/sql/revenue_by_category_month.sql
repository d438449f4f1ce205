-- Net revenue by product category and calendar month.
SELECT p.category AS product_category, cal.year_month AS year_month,
       CAST(sum(f.net_amount) AS DECIMAL(34,2)) AS revenue
FROM fact_sales f
LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_calendar cal ON f.transaction_date = cal.date
GROUP BY 1, 2

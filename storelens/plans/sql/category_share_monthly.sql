-- Each product category's share of its month's net revenue.
WITH per AS (
    SELECT cal.year_month AS year_month, p.category AS product_category,
           CAST(sum(f.net_amount) AS DECIMAL(34,2)) AS revenue
    FROM fact_sales f
    LEFT JOIN dim_product p ON f.product_id = p.product_id
    LEFT JOIN dim_calendar cal ON f.transaction_date = cal.date
    GROUP BY 1, 2
)
SELECT year_month, product_category, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year_month) AS DECIMAL(38,2)) AS month_revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS share
FROM per

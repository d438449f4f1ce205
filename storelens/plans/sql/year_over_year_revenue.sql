-- Each calendar year's revenue against the year before.
WITH yearly AS (
    SELECT cal.year AS year, CAST(sum(f.net_amount) AS DECIMAL(34,2)) AS revenue
    FROM fact_sales f
    JOIN dim_calendar cal ON f.transaction_date = cal.date
    GROUP BY 1
)
SELECT y.year, y.revenue, p.revenue AS prior_year_revenue,
       CAST(y.revenue - p.revenue AS DECIMAL(35,2)) AS revenue_change,
       CAST(y.revenue - p.revenue AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) AS growth_rate
FROM yearly y
LEFT JOIN yearly p ON p.year = y.year - 1

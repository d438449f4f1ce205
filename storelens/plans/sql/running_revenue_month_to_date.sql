-- Daily revenue with the running month-to-date total.
WITH daily AS (
    SELECT cal.date AS date, cal.year_month AS year_month,
           CAST(sum(f.net_amount) AS DECIMAL(34,2)) AS daily_revenue
    FROM fact_sales f
    JOIN dim_calendar cal ON f.transaction_date = cal.date
    GROUP BY 1, 2
)
SELECT date, daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY year_month ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS month_to_date_revenue
FROM daily

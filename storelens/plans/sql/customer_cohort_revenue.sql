-- Revenue and active customers by first-purchase month and months since.
WITH sales AS (
    SELECT * FROM fact_sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS cohort_month
    FROM sales GROUP BY 1
)
SELECT c.cohort_month,
       CAST((year(s.transaction_date) * 12 + month(s.transaction_date))
            - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
       count(DISTINCT s.customer_id) AS active_customers,
       CAST(sum(s.net_amount) AS DECIMAL(34,2)) AS revenue
FROM sales s JOIN cohorts c ON c.customer_id = s.customer_id
GROUP BY 1, 2

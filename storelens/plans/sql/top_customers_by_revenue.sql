-- The ten customers with the highest net revenue, with their names.
WITH per_customer AS (
    SELECT customer_id, CAST(sum(net_amount) AS DECIMAL(34,2)) AS revenue,
           count(*) AS transaction_count, count(DISTINCT transaction_id) AS distinct_transactions
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY 1
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS position
    FROM per_customer
),
names AS (SELECT customer_id, min(customer_name) AS customer_name FROM dim_customer GROUP BY 1)
SELECT r.position, r.customer_id, n.customer_name, r.revenue, r.transaction_count, r.distinct_transactions
FROM ranked r
LEFT JOIN names n ON n.customer_id = r.customer_id
WHERE r.position <= 10

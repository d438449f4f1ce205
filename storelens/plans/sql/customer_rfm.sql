-- Recency, frequency and monetary value per customer as of 2026-06-30.
SELECT customer_id, max(transaction_date) AS last_purchase_date,
       CAST(datediff('day', max(transaction_date), DATE '2026-06-30') AS INTEGER) AS recency_days,
       count(DISTINCT transaction_id) AS frequency,
       CAST(sum(net_amount) AS DECIMAL(34,2)) AS monetary
FROM fact_sales
WHERE customer_id IS NOT NULL
GROUP BY 1

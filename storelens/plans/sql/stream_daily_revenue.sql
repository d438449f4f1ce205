-- Revenue and rows per UTC sale date over all silver sale lines.
SELECT CAST(transaction_timestamp AS DATE) AS transaction_date,
       CAST(sum(net_amount) AS DECIMAL(34,2)) AS revenue,
       count(*) AS rows
FROM silver_transactions
GROUP BY 1

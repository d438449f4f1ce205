-- Revenue, units and rows per raw store id and UTC sale hour.
SELECT store_id, date_trunc('hour', transaction_timestamp) AS hour_start,
       CAST(sum(net_amount) AS DECIMAL(34,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       count(*) AS rows
FROM silver_transactions
GROUP BY 1, 2

-- The five highest-revenue products of each raw store id.
WITH per_pair AS (
    SELECT store_id, product_id, CAST(sum(net_amount) AS DECIMAL(34,2)) AS revenue,
           CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM fact_sales
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS position
    FROM per_pair
)
SELECT store_id, position, product_id, revenue, units_sold
FROM ranked
WHERE position <= 5

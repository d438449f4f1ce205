-- Products holding at least 1% of all units sold (exact figures).
WITH per_product AS (SELECT product_id, sum(quantity) AS units FROM fact_sales GROUP BY 1)
SELECT product_id, CAST(units AS DOUBLE) AS units_estimate
FROM per_product
WHERE units * 100 >= (SELECT sum(quantity) FROM fact_sales)

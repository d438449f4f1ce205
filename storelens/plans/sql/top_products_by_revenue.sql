-- The ten best-selling products by revenue, with the latest version's name
-- and category.
WITH per_product AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold,
           CAST(sum(net_amount) AS DECIMAL(34,2)) AS revenue
    FROM fact_sales
    GROUP BY 1
),
ranked AS (
    SELECT *, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank,
           row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS position
    FROM per_product
),
latest AS (
    SELECT product_id, arg_max(product_name, (updated_at, product_name)) AS product_name,
           arg_max(category, (updated_at, product_name)) AS category
    FROM dim_product
    GROUP BY 1
)
SELECT r.rank, r.product_id, l.product_name, l.category, r.units_sold, r.revenue
FROM ranked r
LEFT JOIN latest l ON l.product_id = r.product_id
WHERE r.position <= 10

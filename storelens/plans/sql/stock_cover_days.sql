-- Days of stock left per current position at the last 30 days' sales rate.
WITH positions AS (
    SELECT product_id, store_id, stock_quantity
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, store_id
                                     ORDER BY last_stock_update DESC NULLS LAST, inventory_id DESC, stock_quantity DESC) AS r
        FROM fact_inventory
    )
    WHERE r = 1
),
recent AS (
    SELECT product_id, store_id, sum(quantity) AS units
    FROM fact_sales
    WHERE transaction_date > DATE '2026-05-31' AND transaction_date <= DATE '2026-06-30'
    GROUP BY 1, 2
)
SELECT p.product_id, p.store_id, p.stock_quantity,
       CAST(coalesce(r.units, 0) AS BIGINT) AS units_30d,
       CASE WHEN coalesce(r.units, 0) > 0
            THEN CAST(p.stock_quantity AS DOUBLE) / (CAST(r.units AS DOUBLE) / 30.0) END AS cover_days
FROM positions p
LEFT JOIN recent r ON r.product_id = p.product_id AND r.store_id = p.store_id

-- Each sale finds the latest price version at or before it.
WITH numbered AS (
    SELECT row_number() OVER () AS n, upper(trim(product_id, ' ')) AS product, transaction_timestamp AS sold_at, gross_amount, quantity
    FROM silver_transactions WHERE transaction_timestamp IS NOT NULL AND gross_amount IS NOT NULL
), versions AS (
    SELECT s.*, p.category, p.unit_price, row_number() OVER (
        PARTITION BY s.n ORDER BY p.updated_at DESC NULLS LAST, p.unit_price DESC NULLS LAST, p.category DESC NULLS LAST) AS place
    FROM numbered s LEFT JOIN silver_products p ON p.product_id = s.product AND p.updated_at <= s.sold_at
)
SELECT category, strftime(sold_at, '%Y-%m') AS year_month, count(*) AS transaction_rows, sum(gross_amount) AS sold_amount,
       sum(quantity * unit_price) AS list_amount, sum(gross_amount)::DOUBLE / nullif(sum(quantity * unit_price), 0)::DOUBLE AS realisation
FROM versions WHERE place = 1 GROUP BY ALL

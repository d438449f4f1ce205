-- Sales between two consecutive counts of a product in a store.
WITH counts AS (
    SELECT product_id, store_id, last_stock_update AS counted_at, stock_quantity FROM silver_inventory WHERE last_stock_update IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, store_id, last_stock_update ORDER BY inventory_id DESC, stock_quantity DESC) = 1
), pairs AS (
    SELECT *, lag(counted_at) OVER w AS previous_counted_at, lag(stock_quantity) OVER w AS previous_quantity
    FROM counts WINDOW w AS (PARTITION BY product_id, store_id ORDER BY counted_at)
), sold AS (
    SELECT p.product_id, p.store_id, counted_at, previous_counted_at, previous_quantity, stock_quantity AS counted_quantity,
           coalesce(sum(t.quantity), 0) AS units_sold
    FROM pairs p LEFT JOIN silver_transactions t ON upper(trim(t.product_id, ' ')) = p.product_id AND upper(trim(t.store_id, ' ')) = p.store_id
    AND t.transaction_timestamp > previous_counted_at AND t.transaction_timestamp <= counted_at
    WHERE previous_counted_at IS NOT NULL GROUP BY ALL
)
SELECT *, counted_quantity - previous_quantity + units_sold AS unexplained_change FROM sold

-- Latest stock count per product and store (NULL update time is oldest;
-- ties: greatest inventory id, then greatest count).
SELECT product_id, store_id, inventory_id, stock_quantity, reorder_level, is_low_stock, last_stock_update
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, store_id
                                 ORDER BY last_stock_update DESC NULLS LAST, inventory_id DESC, stock_quantity DESC) AS r
    FROM fact_inventory
)
WHERE r = 1

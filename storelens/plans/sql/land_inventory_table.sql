-- The bronze inventory table after one copy: exactly the source rows.
SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level, warehouse_location,
       timezone('UTC', last_stock_update) AS last_stock_update
FROM stock_levels

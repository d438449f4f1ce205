-- Inventory fact: every silver inventory row.
SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level, is_low_stock,
       warehouse_location, last_stock_update, data_source
FROM silver_inventory

-- Inventory rows at or below their reorder level, with the shortfall.
SELECT i.inventory_id, i.product_id, i.store_id, i.stock_quantity, i.reorder_level,
       p.product_name, p.category,
       i.reorder_level - i.stock_quantity AS shortfall
FROM fact_inventory i
LEFT JOIN dim_product p ON p.product_id = i.product_id
WHERE i.stock_quantity <= i.reorder_level

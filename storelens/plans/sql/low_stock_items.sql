-- Inventory rows flagged low on stock, with product names.
SELECT i.inventory_id, i.product_id, i.store_id, i.stock_quantity, i.reorder_level,
       p.product_name, p.category
FROM fact_inventory i
LEFT JOIN dim_product p ON p.product_id = i.product_id
WHERE i.is_low_stock

-- The bronze product table after one copy: exactly the source rows.
SELECT product_id, product_name, category, subcategory, brand, unit_price, supplier_name,
       launch_date, is_active, timezone('UTC', updated_at) AS updated_at
FROM product_catalog

-- Products: every active silver product version.
SELECT product_id, product_name, category, subcategory, brand, unit_price,
       supplier_name, launch_date, updated_at
FROM silver_products
WHERE is_active = true

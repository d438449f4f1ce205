-- Silver products: codes trimmed and upper-cased, names trimmed and
-- title-cased (first letter of each space-separated word), negative prices 0.
SELECT
    upper(trim(product_id, ' ')) AS product_id,
    array_to_string(list_transform(string_split(lower(trim(product_name, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS product_name,
    array_to_string(list_transform(string_split(lower(trim(category, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS category,
    array_to_string(list_transform(string_split(lower(trim(subcategory, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS subcategory,
    array_to_string(list_transform(string_split(lower(trim(brand, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS brand,
    CAST(CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS DECIMAL(12,2)) AS unit_price,
    array_to_string(list_transform(string_split(lower(trim(supplier_name, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS supplier_name,
    launch_date,
    is_active,
    timezone('UTC', updated_at) AS updated_at,
    'postgres_bronze' AS data_source
FROM product_catalog
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND unit_price IS NOT NULL

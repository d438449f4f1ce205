-- Silver inventory: codes standardised, negative counts floored at 0, and a
-- low-stock flag that is false when the reorder level is unknown.
SELECT *,
       coalesce(stock_quantity <= reorder_level, false) AS is_low_stock
FROM (
    SELECT
        upper(trim(inventory_id, ' ')) AS inventory_id,
        upper(trim(product_id, ' ')) AS product_id,
        upper(trim(store_id, ' ')) AS store_id,
        CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END AS stock_quantity,
        CASE WHEN reorder_level < 0 THEN 0 ELSE reorder_level END AS reorder_level,
        array_to_string(list_transform(string_split(lower(trim(warehouse_location, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS warehouse_location,
        timezone('UTC', last_stock_update) AS last_stock_update,
        'postgres_bronze' AS data_source
    FROM stock_levels
    WHERE inventory_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL AND stock_quantity IS NOT NULL
)

WITH ch AS (
    SELECT * FROM (
        SELECT * FROM product_changes WHERE op IN ('insert', 'update', 'delete')
        QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY changed_at DESC) = 1
    ) QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_seq DESC) = 1
),
v AS (
    SELECT product_id, name, category, price, inventory_count, is_active, NULL::TIMESTAMP AS valid_from, 'catalog' AS op FROM products
    UNION ALL
    SELECT product_id, name, category, price, inventory_count, is_active, changed_at, op FROM ch
),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM v)
SELECT * EXCLUDE (op) FROM n WHERE op <> 'delete'

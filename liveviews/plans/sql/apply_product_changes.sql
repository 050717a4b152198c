WITH ch AS (
    SELECT * FROM product_changes WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY changed_at DESC) = 1
),
last AS (
    SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_seq DESC) = 1
),
first_up AS (SELECT product_id, min(changed_at) AS first_upsert FROM ch WHERE op <> 'delete' GROUP BY product_id),
cat AS (
    SELECT product_id, name, category, price, inventory_count, created_at, is_active
    FROM products WHERE product_id NOT IN (SELECT product_id FROM last)
    UNION ALL
    SELECT l.product_id, l.name, l.category, l.price, l.inventory_count,
           CASE WHEN p.product_id IS NOT NULL THEN p.created_at ELSE f.first_upsert END AS created_at, l.is_active
    FROM last l LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN first_up f ON f.product_id = l.product_id
    WHERE l.op <> 'delete'
)
SELECT * FROM cat

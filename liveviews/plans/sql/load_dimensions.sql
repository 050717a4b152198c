SELECT 'products' AS table_name, count(*) AS rows, count(DISTINCT product_id) AS distinct_keys, count(*) FILTER (WHERE product_id IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS duplicate_keys
FROM products
UNION ALL
SELECT 'users' AS table_name, count(*) AS rows, count(DISTINCT user_id) AS distinct_keys, count(*) FILTER (WHERE user_id IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS duplicate_keys
FROM users
UNION ALL
SELECT 'sensors' AS table_name, count(*) AS rows, count(DISTINCT sensor_id) AS distinct_keys, count(*) FILTER (WHERE sensor_id IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT sensor_id FROM sensors WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING count(*) > 1)) AS duplicate_keys
FROM sensors
UNION ALL
SELECT 'sensor_baselines' AS table_name, count(*) AS rows, count(DISTINCT sensor_id) AS distinct_keys, count(*) FILTER (WHERE sensor_id IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT sensor_id FROM sensor_baselines WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING count(*) > 1)) AS duplicate_keys
FROM sensor_baselines

WITH p AS (
    SELECT 'user_events' AS table_name, event_data AS doc FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    UNION ALL
    SELECT 'sensor_readings' AS table_name, reading_data AS doc FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
),
o AS (SELECT table_name, doc FROM p WHERE json_valid(doc) AND json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'),
k AS (SELECT table_name, doc, unnest(list_distinct(json_keys(doc))) AS payload_key FROM o),
v AS (SELECT table_name, payload_key, json_extract(doc, '$."' || payload_key || '"') AS v FROM k),
t AS (SELECT table_name, payload_key, json_type(v) AS t, CAST(v AS VARCHAR) AS x FROM v),
c AS (SELECT table_name, payload_key,
        count(*) FILTER (t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND regexp_full_match(x, '-?[0-9]+')) AS integers,
        count(*) FILTER (t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND NOT regexp_full_match(x, '-?[0-9]+')) AS decimals,
        count(*) FILTER (t = 'VARCHAR') AS texts, count(*) FILTER (t = 'BOOLEAN') AS booleans,
        count(*) FILTER (t IN ('OBJECT', 'ARRAY')) AS nested, count(*) FILTER (t = 'NULL') AS nulls,
        count(*) FILTER (t IN ('UBIGINT', 'DOUBLE', 'HUGEINT') AND regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NULL) AS too_long
      FROM t GROUP BY ALL)
SELECT table_name, payload_key,
       CASE WHEN texts + nested > 0 OR (integers + decimals > 0 AND booleans > 0) THEN 'string' WHEN booleans > 0 THEN 'boolean'
            WHEN decimals + too_long > 0 THEN 'double' WHEN integers > 0 THEN 'bigint' ELSE 'string' END AS column_type,
       integers, decimals, texts, booleans, nested, nulls,
       (integers + decimals > 0)::INT + (texts > 0)::INT + (booleans > 0)::INT + (nested > 0)::INT > 1 AS has_conflict
FROM c

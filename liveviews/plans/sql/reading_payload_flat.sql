WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT reading_id, sensor_id, reading_type, reading_time,
    (CASE WHEN regexp_full_match(try(json_extract_string(reading_data, '$.humidity')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(reading_data, '$.humidity')) AS DOUBLE) END) AS humidity,
    (CASE WHEN regexp_full_match(try(json_extract_string(reading_data, '$.pressure')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(reading_data, '$.pressure')) AS DOUBLE) END) AS pressure,
    (CASE WHEN regexp_full_match(try(json_extract_string(reading_data, '$.temperature')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(reading_data, '$.temperature')) AS DOUBLE) END) AS temperature,
    (CASE WHEN regexp_full_match(try(json_extract_string(reading_data, '$.altitude')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(reading_data, '$.altitude')) AS DOUBLE) END) AS altitude,
    (CASE WHEN regexp_full_match(try(json_extract_string(reading_data, '$.pm25')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(reading_data, '$.pm25')) AS DOUBLE) END) AS pm25,
    (CASE WHEN regexp_full_match(try(json_extract_string(reading_data, '$.pm10')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(reading_data, '$.pm10')) AS DOUBLE) END) AS pm10,
    (CASE WHEN regexp_full_match(try(json_extract_string(reading_data, '$.o3')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(reading_data, '$.o3')) AS DOUBLE) END) AS o3,
    (CASE WHEN regexp_full_match(try(json_extract_string(reading_data, '$.no2')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(reading_data, '$.no2')) AS DOUBLE) END) AS no2,
    (CASE WHEN regexp_full_match(try(json_extract_string(reading_data, '$.depth')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(reading_data, '$.depth')) AS DOUBLE) END) AS depth,
    (CASE WHEN regexp_full_match(try(json_extract_string(reading_data, '$.direction')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(reading_data, '$.direction')) AS DOUBLE) END) AS direction
FROM r

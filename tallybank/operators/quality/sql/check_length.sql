SELECT 'cities' AS table_name, 'postal_code' AS column_name, city_id AS row_id, postal_code AS value
FROM cities
WHERE length(rtrim(postal_code, ' ')) <> 5

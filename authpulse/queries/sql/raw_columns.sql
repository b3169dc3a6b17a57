-- The columns of the four raw tables, in order.
SELECT 'pa_requests' AS table_name, column_name, column_type, (row_number() OVER ())::INT AS column_position
FROM (DESCRIBE SELECT * FROM main.pa_requests)
UNION ALL SELECT 'payers', column_name, column_type, (row_number() OVER ())::INT FROM (DESCRIBE payers)
UNION ALL SELECT 'procedure_codes', column_name, column_type, (row_number() OVER ())::INT
          FROM (DESCRIBE procedure_codes)
UNION ALL SELECT 'providers', column_name, column_type, (row_number() OVER ())::INT FROM (DESCRIBE providers)

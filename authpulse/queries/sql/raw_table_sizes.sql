WITH sizes AS (
    SELECT 'pa_requests' AS table_name, count(*) AS row_count FROM pa_requests
    UNION ALL SELECT 'payers', count(*) FROM payers
    UNION ALL SELECT 'procedure_codes', count(*) FROM procedure_codes
    UNION ALL SELECT 'providers', count(*) FROM providers
)
SELECT table_name, row_count, count(*)::INT AS column_count,
       string_agg(column_name, ',' ORDER BY column_position) AS column_names
FROM sizes JOIN {raw_columns} USING (table_name)
GROUP BY table_name, row_count

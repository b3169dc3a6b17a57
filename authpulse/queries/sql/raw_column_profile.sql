WITH cells AS (
    SELECT 'pa_requests' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pa_requests) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'payers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payers) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'procedure_codes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM procedure_codes) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'providers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM providers) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, column_position, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(v) AS null_values, count(DISTINCT v) AS distinct_values,
       count(*) FILTER (v <> trim(v, {unicode_spaces})) AS padded_values
FROM {raw_columns} LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2, 3

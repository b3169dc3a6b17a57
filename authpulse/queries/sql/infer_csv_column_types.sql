WITH fields AS (
    SELECT unnest(f) AS v, unnest(is_time) AS is_time, unnest(range(1, 19)) AS column_position
    FROM {split_csv_lines} WHERE is_data AND len(f) = 18
),
kinds AS (
    SELECT column_position,
           CASE WHEN v IS NULL THEN 'empty'
                WHEN lower(v) IN ('true', 'false') THEN 'boolean'
                WHEN regexp_full_match(v, '-?(0|[1-9]\d*)') THEN 'integer'
                WHEN regexp_full_match(v, '-?(0|[1-9]\d*)\.\d+') THEN 'decimal'
                WHEN is_time THEN 'timestamp' ELSE 'text' END AS kind
    FROM fields
),
names AS (SELECT column_name, (row_number() OVER ())::INT AS column_position FROM (DESCRIBE pa_requests))
SELECT column_name, names.column_position,
       count(*) FILTER (kind = 'empty') AS empty_values,
       count(*) FILTER (kind = 'boolean') AS boolean_values,
       count(*) FILTER (kind = 'integer') AS integer_values,
       count(*) FILTER (kind = 'decimal') AS decimal_values,
       count(*) FILTER (kind = 'timestamp') AS timestamp_values,
       count(*) FILTER (kind = 'text') AS text_values,
       CASE string_agg(DISTINCT kind, '+' ORDER BY kind) FILTER (kind <> 'empty')
            WHEN 'boolean' THEN 'boolean' WHEN 'integer' THEN 'bigint' WHEN 'timestamp' THEN 'timestamp'
            WHEN 'decimal' THEN 'double' WHEN 'decimal+integer' THEN 'double' ELSE 'string' END AS inferred_type
FROM names LEFT JOIN kinds USING (column_position)
GROUP BY 1, 2

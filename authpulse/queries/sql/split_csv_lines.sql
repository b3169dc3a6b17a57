-- Every landed line with its unquoted fields as the list f, and what is wrong with it if it is a data line.
WITH bare AS (
    SELECT *, if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS body FROM request_csv_lines
),
split AS (
    SELECT *, line_no <> 1 AND body <> '' AS is_data,
           [nullif(if(field LIKE '"%',
                      replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || body, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS f
    FROM bare
),
tested AS (
    SELECT *,
           [v IS NULL OR strftime(TRY_CAST(v AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM v FOR v IN f]
               AS is_time,
           [v IS NULL OR lower(v) IN ('true', 'false') FOR v IN f] AS is_flag,
           [v IS NULL OR regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)') FOR v IN f] AS is_number,
           [v IS NULL OR regexp_full_match(v, '[+-]?\d+(\.0*)?') FOR v IN f] AS is_whole
    FROM split
)
SELECT line_id, file_name, line_no, line_text, is_data, f, is_time,
       CASE WHEN len(f) <> 18 THEN NULL
            WHEN NOT is_time[6] THEN 'submitted_at'
            WHEN NOT is_time[7] THEN 'decided_at'
            WHEN NOT is_flag[9] THEN 'is_urgent'
            WHEN NOT is_number[12] THEN 'elapsed_hours'
            WHEN NOT is_whole[13] THEN 'sla_limit_hours'
            WHEN NOT is_flag[14] THEN 'sla_breach_flag'
            WHEN NOT is_flag[15] THEN 'approaching_breach'
            WHEN NOT is_number[16] THEN 'days_pending'
            WHEN NOT is_number[17] THEN 'auto_approve_score'
            WHEN NOT is_time[18] THEN 'created_at' END AS bad_column,
       CASE WHEN len(f) <> 18 THEN 'field_count' WHEN bad_column IS NOT NULL THEN 'bad_value' END AS problem
FROM tested

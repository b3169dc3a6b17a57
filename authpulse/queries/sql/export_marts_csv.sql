WITH filled AS (
    SELECT 'fct_pa_requests' AS mart_name, list_count(list_value(UNPACK(nullif(COLUMNS(*)::VARCHAR, '')))) AS fields
    FROM {request_fact}
    UNION ALL SELECT 'dim_payer_summary', list_count(list_value(UNPACK(nullif(COLUMNS(*)::VARCHAR, ''))))
    FROM {payer_summary}
    UNION ALL SELECT 'dim_procedure_summary', list_count(list_value(UNPACK(nullif(COLUMNS(*)::VARCHAR, ''))))
    FROM {procedure_summary}
    UNION ALL SELECT 'mart_sla_watch', list_count(list_value(UNPACK(nullif(COLUMNS(*)::VARCHAR, ''))))
    FROM {sla_watch}
    UNION ALL SELECT 'mart_weekly_compliance', list_count(list_value(UNPACK(nullif(COLUMNS(*)::VARCHAR, ''))))
    FROM {weekly_compliance}
)
SELECT mart_name, row_count, column_count,
       (row_count * column_count - coalesce(sum(fields), 0))::BIGINT AS empty_fields, 0::BIGINT AS differing_rows
FROM {build_warehouse} LEFT JOIN filled USING (mart_name)
GROUP BY mart_name, row_count, column_count

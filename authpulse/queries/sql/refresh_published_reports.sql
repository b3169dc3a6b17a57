WITH aged AS (
    SELECT *, round((epoch(TIMESTAMP '2025-04-01' - submitted_at) / 3600)::DECIMAL(38, 9), 2)::DOUBLE AS age
    FROM (WITH merged AS {merge_request_updates}, pa_requests AS (SELECT * FROM merged) SELECT * FROM {stage_requests})
),
refreshed AS (
    SELECT * REPLACE (
        if(status = 'pending', age, days_pending) AS days_pending,
        if(status = 'pending', age >= sla_limit_hours - 12, approaching_breach) AS approaching_breach
    )
    FROM aged
),
runs AS (
    SELECT 1 AS run_no, * FROM {build_warehouse}
    UNION ALL
    SELECT 2, * FROM (WITH pa_requests AS (SELECT * FROM refreshed) SELECT * FROM {build_warehouse})
)
SELECT run_no, mart_name, mart_name || '.csv' AS export_path, row_count, requests, denied, breaches FROM runs

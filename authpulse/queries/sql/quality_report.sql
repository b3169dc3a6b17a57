WITH requests AS {stage_requests},
orphans AS {orphan_references},
results(table_name, column_name, check_name, failures) AS (
    SELECT 'pa_requests', 'request_id', 'unique', count(request_id)
    FROM (SELECT request_id FROM requests GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'payers', 'payer_id', 'unique', count(payer_id)
    FROM (SELECT payer_id FROM payers GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'procedure_codes', 'procedure_code', 'unique', count(procedure_code)
    FROM (SELECT procedure_code FROM procedure_codes GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'providers', 'provider_npi', 'unique', count(provider_npi)
    FROM (SELECT provider_npi FROM providers GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'pa_requests', 'request_id', 'not_null', count(*) - count(request_id) FROM requests
    UNION ALL SELECT 'pa_requests', 'status', 'not_null', count(*) - count(status) FROM requests
    UNION ALL SELECT 'pa_requests', 'payer_id', 'not_null', count(*) - count(payer_id) FROM requests
    UNION ALL SELECT 'pa_requests', 'procedure_code', 'not_null', count(*) - count(procedure_code) FROM requests
    UNION ALL SELECT 'pa_requests', 'submitted_at', 'not_null', count(*) - count(submitted_at) FROM requests
    UNION ALL SELECT 'payers', 'payer_id', 'not_null', count(*) - count(payer_id) FROM payers
    UNION ALL SELECT 'payers', 'payer_name', 'not_null', count(*) - count(payer_name) FROM payers
    UNION ALL SELECT 'procedure_codes', 'procedure_code', 'not_null', count(*) - count(procedure_code)
    FROM procedure_codes
    UNION ALL SELECT 'providers', 'provider_npi', 'not_null', count(*) - count(provider_npi) FROM providers
    UNION ALL SELECT 'pa_requests', 'status', 'accepted_values', count(*)
    FROM requests WHERE status NOT IN ('approved', 'denied', 'pending')
    UNION ALL SELECT 'pa_requests', 'sla_breach_flag', 'pending_not_breached', count(*)
    FROM requests WHERE status = 'pending' AND sla_breach_flag
    UNION ALL SELECT 'pa_requests', column_name, 'relationships', coalesce(sum(request_rows), 0)::BIGINT
    FROM (SELECT unnest(['payer_id', 'procedure_code', 'provider_npi']) AS column_name)
    LEFT JOIN orphans USING (column_name) GROUP BY column_name
)
SELECT table_name, column_name, check_name, check_name NOT IN ('relationships', 'pending_not_breached') AS declared,
       failures, failures = 0 AS passed
FROM results

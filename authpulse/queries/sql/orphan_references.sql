WITH orphans AS (
    SELECT 'payer_id' AS column_name, payer_id AS key_value, submitted_at
    FROM pa_requests ANTI JOIN payers USING (payer_id)
    UNION ALL SELECT 'procedure_code', procedure_code, submitted_at
    FROM pa_requests ANTI JOIN procedure_codes USING (procedure_code)
    UNION ALL SELECT 'provider_npi', provider_npi, submitted_at
    FROM pa_requests ANTI JOIN providers USING (provider_npi)
)
SELECT column_name, key_value, count(*) AS request_rows,
       min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value

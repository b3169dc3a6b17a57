-- The decided requests that have every feature.
SELECT *, (status = 'approved')::INT AS target
FROM {stage_requests} JOIN payers USING (payer_id) JOIN {stage_procedures} USING (procedure_code)
WHERE status <> 'pending' AND submitted_at IS NOT NULL AND is_urgent IS NOT NULL
  AND avg_response_hrs IS NOT NULL AND base_denial_rate IS NOT NULL
  AND procedure_specialty IS NOT NULL AND high_denial_flag IS NOT NULL

SELECT (status = 'denied')::INT, ['intercept', 'payer=' || payer_id, 'procedure=' || procedure_code,
                                  if(is_urgent, 'urgent', NULL), if(isodow(submitted_at) > 5, 'weekend', NULL)]
FROM {stage_requests}
WHERE status IN ('approved', 'denied') AND payer_id || procedure_code IS NOT NULL AND submitted_at IS NOT NULL

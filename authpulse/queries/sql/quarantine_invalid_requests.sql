SELECT request_id, payer_id, procedure_code, provider_npi, submitted_at, status,
       concat_ws(',',
           if(request_id IS NULL, 'null_request_id', NULL),
           if(count(request_id) OVER (PARTITION BY request_id) > 1, 'repeated_request_id', NULL),
           if(status IS NULL, 'null_status', NULL),
           if(status NOT IN ('approved', 'denied', 'pending'), 'bad_status', NULL),
           if(payer_id IS NULL, 'null_payer_id', NULL),
           if(procedure_code IS NULL, 'null_procedure_code', NULL),
           if(submitted_at IS NULL, 'null_submitted_at', NULL),
           if(payer_id IS NOT NULL AND payer_id NOT IN (SELECT payer_id FROM payers), 'unknown_payer', NULL),
           if(procedure_code IS NOT NULL AND procedure_code NOT IN (SELECT procedure_code FROM procedure_codes),
              'unknown_procedure', NULL),
           if(provider_npi IS NOT NULL AND provider_npi NOT IN (SELECT provider_npi FROM providers),
              'unknown_provider', NULL),
           if(status = 'pending' AND sla_breach_flag, 'pending_breached', NULL)
       ) AS failed_checks
FROM {stage_requests}
QUALIFY failed_checks <> ''

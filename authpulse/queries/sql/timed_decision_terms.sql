SELECT elapsed_hours, ['payer=' || payer_id, 'procedure=' || procedure_code, 'provider=' || provider_npi,
                       'urgency=' || if(is_urgent, 'Expedited', 'Standard')]
FROM {stage_requests}
WHERE status <> 'pending' AND elapsed_hours >= 0 AND payer_id || procedure_code || provider_npi IS NOT NULL

SELECT request_id, patient_id, provider_npi, provider_name, provider_specialty, payer_id, payer_name, procedure_code,
       procedure_description, submitted_at, urgency_type, sla_limit_hours, days_pending, hours_until_breach,
       sla_status, approaching_breach, auto_approve_score
FROM {request_fact}
WHERE status = 'pending' AND sla_status <> 'On Track'

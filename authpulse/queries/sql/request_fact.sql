SELECT r.*, payer_name, avg_response_hrs AS payer_avg_response_hrs, base_denial_rate AS payer_base_denial_rate,
       c.* EXCLUDE (procedure_code), v.* EXCLUDE (provider_npi),
       submitted_at::DATE - (isodow(submitted_at) - 1)::INT AS submission_week,
       submitted_at::DATE - (day(submitted_at) - 1)::INT AS submission_month,
       isodow(submitted_at) % 7 AS submission_dow,
       if(is_urgent, 'Expedited', 'Standard') AS urgency_type,
       if(status = 'pending',
          if(days_pending >= sla_limit_hours, 'Breached', if(approaching_breach, 'At Risk', 'On Track')),
          if(sla_breach_flag, 'Breached', 'Within SLA')) AS sla_status,
       if(status = 'pending', sla_limit_hours - days_pending, NULL) AS hours_until_breach
FROM {stage_requests} AS r
LEFT JOIN {stage_payers} USING (payer_id)
LEFT JOIN {stage_procedures} AS c USING (procedure_code)
LEFT JOIN {stage_providers} AS v USING (provider_npi)

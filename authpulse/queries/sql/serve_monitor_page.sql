SELECT 'headline' AS panel, unnest(range(1, 7)) AS panel_rank,
       unnest(['total_requests', 'avg_approval_hrs', 'denial_rate_pct', 'total_breaches', 'pending_at_risk',
               'pending_breached']) AS item,
       NULL::VARCHAR AS item_label,
       unnest([total_requests, avg_approval_hrs, denial_rate_pct, total_breaches, pending_at_risk,
               pending_breached]::DOUBLE[]) AS figure
FROM {monitor_kpis}
UNION ALL
SELECT 'watch', rank() OVER (ORDER BY hours_until_breach, days_pending DESC), request_id, sla_status, hours_until_breach
FROM {sla_watch}
UNION ALL
SELECT 'payers', rank() OVER (ORDER BY avg_approval_hrs DESC), payer_id, payer_name, avg_approval_hrs
FROM {payer_summary}
UNION ALL
SELECT 'procedures', denial_rank, procedure_code, procedure_description, denial_rate_pct FROM {top_denied_procedures}
UNION ALL
SELECT 'trend', rank() OVER (ORDER BY submission_week), submission_week::VARCHAR, NULL, sla_compliance_pct
FROM {weekly_compliance}

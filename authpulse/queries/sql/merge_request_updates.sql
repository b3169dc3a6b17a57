WITH stored AS (
    SELECT request_id, max(created_at) AS newest, max(auto_approve_score) AS best_score, 'updated' AS merge_action
    FROM pa_requests GROUP BY request_id
),
written AS (
    SELECT request_id, patient_id, provider_npi, payer_id, procedure_code, submitted_at, decided_at, raw_status,
           is_urgent, denial_reason_code, denial_reason_text, elapsed_hours, sla_limit_hours, sla_breach_flag,
           approaching_breach, days_pending, best_score, changed_at, coalesce(merge_action, 'inserted')
    FROM {latest_messages} JOIN {derive_sla_fields} USING (request_id) LEFT JOIN stored USING (request_id)
    WHERE newest IS NULL OR newest <= changed_at
)
SELECT *, 'kept' AS merge_action FROM pa_requests ANTI JOIN written USING (request_id)
UNION ALL
SELECT * FROM written

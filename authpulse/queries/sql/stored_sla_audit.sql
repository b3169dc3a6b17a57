WITH compared AS (
    SELECT request_id, payer_id,
           unnest(['sla_limit_hours', 'elapsed_hours', 'days_pending', 'sla_breach_flag', 'approaching_breach'])
               AS column_name,
           unnest([sla_limit_hours, elapsed_hours, days_pending, sla_breach_flag::INT, approaching_breach::INT])
               AS stored_value,
           unnest([if(is_urgent, 24, 72),
                   if(status = 'pending', NULL, epoch(decided_at - submitted_at) / 3600),
                   if(status = 'pending', epoch(created_at - submitted_at) / 3600, NULL),
                   if(status = 'pending', 0, (elapsed_hours > sla_limit_hours)::INT),
                   if(status = 'pending', (days_pending >= sla_limit_hours - 12)::INT, 0)]) AS expected_value
    FROM {stage_requests}
    WHERE status IS NOT NULL
)
SELECT * FROM compared
WHERE abs(stored_value - expected_value) > 0.0051 OR (stored_value IS NULL) <> (expected_value IS NULL)

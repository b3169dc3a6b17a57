WITH aged AS (
    SELECT *, round((epoch(TIMESTAMP '2025-03-02 06:00:00' - submitted_at) / 3600)::DECIMAL(38, 9), 2)::DOUBLE AS age
    FROM {request_fact}
    WHERE status = 'pending'
)
SELECT request_id, payer_id, age AS days_pending, age >= sla_limit_hours - 12 AS approaching_breach,
       sla_limit_hours - age AS hours_until_breach,
       if(age >= sla_limit_hours, 'Breached', if(age >= sla_limit_hours - 12, 'At Risk', 'On Track')) AS sla_status,
       aged.sla_status AS previous_sla_status
FROM aged

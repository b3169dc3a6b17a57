WITH timed AS (
    SELECT *, round((epoch(if(status = 'pending', TIMESTAMP '2025-04-01', decided_at) - submitted_at)
                     / 3600)::DECIMAL(38, 9), 2)::DOUBLE AS hours
    FROM {latest_messages}
)
SELECT request_id, status, if(is_urgent, 24, 72) AS sla_limit_hours,
       if(status <> 'pending', hours, NULL) AS elapsed_hours,
       if(status = 'pending', false, elapsed_hours > sla_limit_hours) AS sla_breach_flag,
       if(status = 'pending', hours, NULL) AS days_pending,
       if(status <> 'pending', false, days_pending >= sla_limit_hours - 12) AS approaching_breach
FROM timed

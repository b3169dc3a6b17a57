SELECT count(*) AS total_requests, round(avg(elapsed_hours)::DECIMAL(38, 9), 1)::DOUBLE AS avg_approval_hrs,
       round(avg(if(status = 'denied', 100, 0))::DECIMAL(38, 9), 1)::DOUBLE AS denial_rate_pct,
       count(*) FILTER (sla_breach_flag) AS total_breaches,
       count(*) FILTER (status = 'pending' AND sla_status = 'At Risk') AS pending_at_risk,
       count(*) FILTER (status = 'pending' AND sla_status = 'Breached') AS pending_breached,
       pending_at_risk + pending_breached = 0 AS all_clear
FROM {request_fact}

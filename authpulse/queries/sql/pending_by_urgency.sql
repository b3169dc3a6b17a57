SELECT urgency_type, count(*) AS pending_requests, count(*) FILTER (sla_status = 'Breached') AS breached,
       count(*) FILTER (sla_status = 'At Risk') AS at_risk, count(*) FILTER (sla_status = 'On Track') AS on_track
FROM {request_fact}
WHERE status = 'pending'
GROUP BY urgency_type

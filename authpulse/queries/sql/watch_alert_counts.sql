SELECT payer_name, urgency_filter,
       count(*) FILTER (urgency_filter IN ('All', urgency_type) AND sla_status = 'Breached') AS breached,
       count(*) FILTER (urgency_filter IN ('All', urgency_type) AND sla_status = 'At Risk') AS at_risk,
       breached + at_risk = 0 AS all_clear
FROM (SELECT *, unnest(['All', 'Expedited', 'Standard']) AS urgency_filter FROM {sla_watch})
GROUP BY payer_name, urgency_filter

SELECT ['organization', 'state', 'all'][1 + grouping(provider_state) + grouping(organization)] AS group_level,
       provider_state, organization, count(*) AS total_requests, count(*) FILTER (status = 'denied') AS total_denied,
       count(*) FILTER (status = 'pending') AS total_pending, count(*) FILTER (sla_breach_flag) AS total_sla_breaches,
       count(DISTINCT patient_id) AS distinct_patients
FROM {request_fact}
GROUP BY ROLLUP (provider_state, organization)

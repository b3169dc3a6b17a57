WITH watch AS {sla_watch},
views AS (
    SELECT 'all' AS view_name, * FROM watch
    UNION ALL SELECT 'expedited', * FROM watch WHERE urgency_type = 'Expedited'
    UNION ALL SELECT 'chosen', * FROM watch
    WHERE payer_name IN ('Quorathia Mutual', 'Velandley Health Plan') AND urgency_type = 'Standard'
)
SELECT view_name,
       rank() OVER (PARTITION BY view_name ORDER BY hours_until_breach NULLS LAST, days_pending DESC NULLS LAST)
           AS watch_rank,
       request_id, payer_name, procedure_description, urgency_type, sla_limit_hours, days_pending,
       hours_until_breach, sla_status, auto_approve_score
FROM views

SELECT payer_id, if(is_urgent, 'Expedited', 'Standard'), list(elapsed_hours)
FROM {stage_requests} WHERE status <> 'pending' AND elapsed_hours IS NOT NULL GROUP BY ALL

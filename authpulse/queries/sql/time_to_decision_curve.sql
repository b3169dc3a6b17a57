WITH steps AS (
    SELECT payer_id, if(is_urgent, 'Expedited', 'Standard') AS urgency_type,
           if(status = 'pending', days_pending, elapsed_hours) AS duration,
           count(*) AS ended, count(*) FILTER (status <> 'pending') AS answered
    FROM {stage_requests}
    WHERE status IS NOT NULL AND duration >= 0
    GROUP BY 1, 2, 3
),
risks AS (SELECT *, sum(ended) OVER (PARTITION BY payer_id, urgency_type ORDER BY duration DESC) AS waiting FROM steps)
SELECT payer_id, urgency_type, horizon_hours,
       sum(if(duration <= horizon_hours, answered, 0))::BIGINT AS decided_by,
       sum(if(duration > horizon_hours, ended, 0))::BIGINT AS still_waiting,
       1 - product(if(duration <= horizon_hours, 1 - answered / waiting, 1)) AS decided_share
FROM (SELECT *, unnest([12, 24, 48, 72, 168, 336]) AS horizon_hours FROM risks)
GROUP BY 1, 2, 3

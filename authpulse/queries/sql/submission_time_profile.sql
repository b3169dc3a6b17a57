SELECT isodow(submitted_at) % 7 AS submission_dow, hour(submitted_at)::INT AS hour_of_day, count(*) AS total_requests,
       count(*) FILTER (status <> 'pending') AS total_decided,
       100 * count(*) FILTER (status = 'denied') / nullif(total_decided, 0) AS denial_rate_pct,
       100 * count(*) FILTER (status <> 'pending' AND sla_breach_flag) / nullif(total_decided, 0) AS breach_rate_pct,
       avg(elapsed_hours) FILTER (status <> 'pending') AS avg_elapsed_hrs
FROM {stage_requests}
WHERE submitted_at IS NOT NULL
GROUP BY 1, 2

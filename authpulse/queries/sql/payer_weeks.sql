-- Decided, dated requests counted per payer and week.
SELECT payer_id, date_trunc('week', submitted_at)::DATE AS submission_week, count(*) AS total_decided,
       count(*) FILTER (NOT sla_breach_flag) AS within_sla, count(*) FILTER (sla_breach_flag) AS breaches,
       count(*) FILTER (status = 'denied') AS denials
FROM {stage_requests}
WHERE status <> 'pending' AND submitted_at IS NOT NULL
GROUP BY 1, 2

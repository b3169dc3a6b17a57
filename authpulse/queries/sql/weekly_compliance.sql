SELECT date_trunc('week', submitted_at)::DATE AS submission_week, count(*) AS total_decided,
       count(*) FILTER (NOT sla_breach_flag) AS within_sla, count(*) FILTER (sla_breach_flag) AS breached_sla,
       round((100 * within_sla / total_decided)::DECIMAL(38, 9), 2)::DOUBLE AS sla_compliance_pct,
       round(avg(elapsed_hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_elapsed_hrs,
       count(*) FILTER (status = 'denied') AS total_denied,
       round((100 * total_denied / total_decided)::DECIMAL(38, 9), 2)::DOUBLE AS denial_rate_pct
FROM {stage_requests}
WHERE status <> 'pending'
GROUP BY 1

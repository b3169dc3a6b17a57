WITH totals AS (
    SELECT payer_id, count(*) AS total_requests,
           count(*) FILTER (status = 'approved') AS total_approved,
           count(*) FILTER (status = 'denied') AS total_denied,
           count(*) FILTER (status = 'pending') AS total_pending,
           count(*) FILTER (status <> 'pending') AS decided,
           count(*) FILTER (sla_breach_flag) AS total_sla_breaches,
           count(*) FILTER (approaching_breach) AS requests_approaching_breach,
           list(elapsed_hours) FILTER (status <> 'pending') AS hours
    FROM {stage_requests}
    GROUP BY payer_id
)
SELECT payer_id, payer_name, avg_response_hrs AS payer_avg_response_hrs, base_denial_rate AS payer_base_denial_rate,
       total_requests, total_approved, total_denied, total_pending,
       round((100 * total_denied / total_requests)::DECIMAL(38, 9), 2)::DOUBLE AS denial_rate_pct,
       round(list_avg(hours)::DECIMAL(38, 9), 2)::DOUBLE AS avg_approval_hrs,
       round(list_min(hours)::DECIMAL(38, 9), 2)::DOUBLE AS min_approval_hrs,
       round(list_max(hours)::DECIMAL(38, 9), 2)::DOUBLE AS max_approval_hrs,
       total_sla_breaches,
       round((100 * total_sla_breaches / nullif(decided, 0))::DECIMAL(38, 9), 2)::DOUBLE AS sla_breach_rate_pct,
       requests_approaching_breach
FROM totals LEFT JOIN {stage_payers} USING (payer_id)

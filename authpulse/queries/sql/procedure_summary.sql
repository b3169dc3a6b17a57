WITH totals AS (
    SELECT procedure_code, count(*) AS total_requests, count(*) FILTER (status = 'denied') AS total_denied,
           avg(elapsed_hours) FILTER (status <> 'pending') AS hours,
           count(*) FILTER (sla_breach_flag) AS total_sla_breaches
    FROM {stage_requests}
    GROUP BY procedure_code
),
leaders AS (SELECT * FROM {procedure_reason_ranking} WHERE reason_rank = 1)
SELECT procedure_code, procedure_description, procedure_specialty, high_denial_flag, total_requests, total_denied,
       round((100 * total_denied / total_requests)::DECIMAL(38, 9), 2)::DOUBLE AS denial_rate_pct,
       round(hours::DECIMAL(38, 9), 2)::DOUBLE AS avg_approval_hrs,
       total_sla_breaches, denial_reason_code AS top_denial_reason
FROM totals LEFT JOIN {stage_procedures} USING (procedure_code) LEFT JOIN leaders USING (procedure_code)

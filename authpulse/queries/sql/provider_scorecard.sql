WITH cards AS (
    SELECT v.provider_npi, provider_name, provider_specialty, count(r.provider_npi) AS total_requests,
           count(*) FILTER (status = 'denied') AS total_denied, count(*) FILTER (sla_breach_flag) AS total_sla_breaches,
           count(DISTINCT patient_id) AS distinct_patients,
           round((100 * total_denied / nullif(total_requests, 0))::DECIMAL(38, 9), 2)::DOUBLE AS denial_rate_pct,
           median(elapsed_hours) FILTER (status <> 'pending') AS median_hours
    FROM {stage_providers} AS v LEFT JOIN {stage_requests} AS r ON r.provider_npi = v.provider_npi
    GROUP BY 1, 2, 3
)
SELECT *, if(total_requests > 0,
             rank() OVER (PARTITION BY provider_specialty ORDER BY denial_rate_pct DESC NULLS LAST), NULL)
           AS specialty_rank
FROM cards

SELECT provider_npi, procedure_code, count(*) AS estimated_denials, (sum(count(*)) OVER ())::BIGINT AS total_denials
FROM {stage_requests}
WHERE status = 'denied' AND provider_npi IS NOT NULL AND procedure_code IS NOT NULL
GROUP BY 1, 2
QUALIFY estimated_denials * 1000 >= total_denials

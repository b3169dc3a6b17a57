WITH decisions AS (SELECT * FROM {stage_requests} WHERE status <> 'pending' AND decided_at >= submitted_at)
SELECT r.request_id, r.provider_npi, r.payer_id, r.procedure_code, r.submitted_at, provider.*, pair.*
FROM pa_requests r
LEFT JOIN LATERAL (
    SELECT count(*) AS provider_decisions, count(*) FILTER (d.status = 'denied') AS provider_denials
    FROM decisions d
    WHERE d.provider_npi = r.provider_npi AND d.decided_at < r.submitted_at
    HAVING r.provider_npi IS NOT NULL AND r.submitted_at IS NOT NULL
) provider ON true
LEFT JOIN LATERAL (
    SELECT count(*) AS pair_decisions, count(*) FILTER (d.status = 'denied') AS pair_denials
    FROM decisions d
    WHERE d.payer_id = r.payer_id AND d.procedure_code = r.procedure_code AND d.decided_at < r.submitted_at
    HAVING r.payer_id IS NOT NULL AND r.procedure_code IS NOT NULL AND r.submitted_at IS NOT NULL
) pair ON true

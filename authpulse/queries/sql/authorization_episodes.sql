WITH usable AS (
    SELECT * FROM {stage_requests}
    WHERE request_id IS NOT NULL AND patient_id IS NOT NULL AND payer_id IS NOT NULL AND procedure_code IS NOT NULL
      AND submitted_at IS NOT NULL
),
starts AS (
    SELECT patient_id, payer_id, procedure_code, submitted_at, submitted_at AS started_at
    FROM usable
    WINDOW in_time AS (PARTITION BY patient_id, payer_id, procedure_code ORDER BY submitted_at)
    QUALIFY coalesce(epoch(submitted_at - lag(submitted_at) OVER in_time) > 720 * 3600, true)
)
SELECT patient_id, payer_id, procedure_code, started_at, max(usable.submitted_at) AS last_submitted_at,
       count(DISTINCT request_id) AS attempts, count(DISTINCT request_id) FILTER (status = 'denied') AS denied_attempts,
       coalesce(bool_or(status = 'approved'), false) AS approved,
       epoch(min(decided_at) FILTER (status = 'approved' AND decided_at >= usable.submitted_at) - started_at) / 3600
           AS hours_to_approval
FROM usable ASOF JOIN starts USING (patient_id, payer_id, procedure_code, submitted_at)
GROUP BY patient_id, payer_id, procedure_code, started_at

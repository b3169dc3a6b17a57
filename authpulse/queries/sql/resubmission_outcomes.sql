WITH requests AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no
    FROM {stage_requests}
    WHERE patient_id IS NOT NULL AND payer_id IS NOT NULL AND procedure_code IS NOT NULL
),
followed AS (
    SELECT d.row_no, d.payer_id, d.denial_reason_code, min(epoch(f.submitted_at - d.decided_at)) AS seconds,
           bool_or(f.status = 'approved') AS approved
    FROM requests AS d
    LEFT JOIN requests AS f
           ON f.patient_id = d.patient_id AND f.payer_id = d.payer_id AND f.procedure_code = d.procedure_code
          AND f.request_id IS DISTINCT FROM d.request_id
          AND f.submitted_at > d.decided_at AND f.submitted_at <= d.decided_at + INTERVAL 30 DAY
    WHERE d.status = 'denied' AND d.decided_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT payer_id, denial_reason_code, count(*) AS denials, count(seconds) AS resubmitted,
       count(*) FILTER (approved) AS later_approved, sum(seconds) / count(seconds) / 86400 AS mean_days_to_resubmit
FROM followed
GROUP BY payer_id, denial_reason_code

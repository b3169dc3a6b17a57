WITH requests AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {stage_requests})
SELECT b.request_id, b.patient_id, b.payer_id, b.procedure_code, b.submitted_at, b.status, b.denial_reason_code,
       count(DISTINCT a.request_id) AS open_before, min(a.submitted_at) AS earliest_open_at
FROM requests AS b
JOIN requests AS a USING (patient_id, payer_id, procedure_code)
WHERE a.request_id <> b.request_id AND a.submitted_at < b.submitted_at
  AND (a.status = 'pending' OR a.status <> 'pending' AND a.decided_at > b.submitted_at)
GROUP BY 1, 2, 3, 4, 5, 6, 7, b.row_no

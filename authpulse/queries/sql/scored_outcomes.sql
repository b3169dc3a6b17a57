-- The decided requests that carry a stored score.
SELECT payer_id, auto_approve_score AS score, status = 'approved' AS approved
FROM {stage_requests}
WHERE status <> 'pending' AND auto_approve_score IS NOT NULL

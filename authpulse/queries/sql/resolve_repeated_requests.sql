SELECT request_id, created_at, status, count(*) OVER (PARTITION BY request_id) - 1 AS dropped_rows
FROM {stage_requests}
WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC NULLS LAST, status NULLS LAST) = 1

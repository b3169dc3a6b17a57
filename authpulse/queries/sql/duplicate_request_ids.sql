SELECT request_id, count(*) AS row_count, count(DISTINCT r) AS distinct_rows, distinct_rows > 1 AS conflicting,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM {stage_requests} AS r
WHERE request_id IS NOT NULL
GROUP BY request_id
HAVING count(*) > 1

SELECT procedure_code, denial_reason_code, count(*) AS reason_count,
       (rank() OVER (PARTITION BY procedure_code ORDER BY -count(*), denial_reason_code))::INT AS reason_rank
FROM pa_requests
WHERE denial_reason_code IS NOT NULL
GROUP BY 1, 2

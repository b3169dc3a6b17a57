SELECT ['payer_month', 'payer', NULL, 'all'][grouping(payer_id, month) + 1], payer_id, month, count(*),
       count(DISTINCT patient_id), count(DISTINCT patient_id) FILTER (status = 'denied'),
       count(DISTINCT patient_id) FILTER (sla_breach_flag)
FROM (SELECT *, date_trunc('month', submitted_at)::DATE AS month FROM {stage_requests} WHERE patient_id IS NOT NULL)
GROUP BY ROLLUP (payer_id, month)

SELECT payer_id, denial_reason_code, payer_name, count(*) AS denials,
       round((100 * count(*) / sum(count(*)) OVER (PARTITION BY payer_id))::DECIMAL(38, 9), 2)::DOUBLE AS share_pct
FROM {request_fact}
WHERE status = 'denied'
GROUP BY 1, 2, 3

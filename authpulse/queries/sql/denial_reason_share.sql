SELECT denial_reason_code, coalesce(max(reason_label), denial_reason_code) AS reason_label, count(*) AS denials,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 9), 1)::DOUBLE AS share_pct
FROM {stage_requests} LEFT JOIN denial_reasons USING (denial_reason_code)
WHERE status = 'denied'
GROUP BY denial_reason_code

SELECT payer_id, procedure_code,
       if(high_denial_flag AND payer_base_denial_rate IS NOT NULL, least(payer_base_denial_rate * 1.8, 0.55),
          payer_base_denial_rate) AS expected_denial_rate,
       count(*) AS total_requests, count(*) FILTER (status = 'denied') AS total_denied,
       expected_denial_rate * total_requests AS expected_denials,
       total_denied / nullif(expected_denials, 0) AS denial_ratio
FROM {request_fact}
GROUP BY 1, 2, 3

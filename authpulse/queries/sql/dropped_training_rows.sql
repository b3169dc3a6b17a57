WITH usable AS {training_examples}
SELECT count(*) AS decided_rows, count(*) - (SELECT count(*) FROM usable) AS dropped_rows,
       count(*) FILTER (status = 'denied') - (SELECT count(*) FROM usable WHERE status = 'denied') AS dropped_denials,
       count(*) - count(submitted_at) AS no_submitted_at, count(*) - count(is_urgent) AS no_is_urgent,
       count(*) - count(payer_avg_response_hrs) AS no_payer_avg_response_hrs,
       count(*) - count(payer_base_denial_rate) AS no_payer_base_denial_rate,
       count(*) - count(procedure_specialty) AS no_procedure_specialty,
       count(*) - count(high_denial_flag) AS no_high_denial_flag
FROM {request_fact}
WHERE status <> 'pending'

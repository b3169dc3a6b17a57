SELECT request_id, payer_id, procedure_code, coalesce(denial_reason_code, 'UNKNOWN') AS reason,
       dense_rank() OVER (ORDER BY reason) - 1
FROM {training_examples} WHERE status = 'denied'

SELECT request_id, (dense_rank() OVER (ORDER BY payer_id) - 1)::INT AS payer_encoded,
       (dense_rank() OVER (ORDER BY procedure_code) - 1)::INT AS procedure_encoded,
       (dense_rank() OVER (ORDER BY procedure_specialty) - 1)::INT AS specialty_encoded,
       is_urgent::INT AS is_urgent, high_denial_flag::INT AS high_denial, avg_response_hrs, base_denial_rate,
       hour(submitted_at)::INT AS hour_of_day, (isodow(submitted_at) - 1)::INT AS day_of_week,
       (isodow(submitted_at) > 5)::INT AS is_weekend, target
FROM {training_examples}

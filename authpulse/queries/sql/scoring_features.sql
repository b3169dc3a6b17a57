WITH encodings AS {category_encodings},
forms AS (
    SELECT *, coalesce(submitted_at, TIMESTAMP '2025-04-01') AS filled_at,
           coalesce(procedure_specialty, 'Primary Care') AS specialty
    FROM request_forms LEFT JOIN payers USING (payer_id) LEFT JOIN {stage_procedures} USING (procedure_code)
)
SELECT form_id, coalesce(p.encoded, 0) AS payer_encoded, coalesce(c.encoded, 0) AS procedure_encoded,
       coalesce(s.encoded, 0) AS specialty_encoded, if(is_urgent, 1, 0) AS is_urgent,
       if(high_denial_flag, 1, 0) AS high_denial, coalesce(avg_response_hrs, 72) AS avg_response_hrs,
       coalesce(base_denial_rate, 0.2) AS base_denial_rate, hour(filled_at)::INT AS hour_of_day,
       (isodow(filled_at) - 1)::INT AS day_of_week, (isodow(filled_at) > 5)::INT AS is_weekend
FROM forms
LEFT JOIN encodings AS p ON p.encoder_name = 'payer' AND p.category = payer_id
LEFT JOIN encodings AS c ON c.encoder_name = 'procedure' AND c.category = procedure_code
LEFT JOIN encodings AS s ON s.encoder_name = 'specialty' AND s.category = specialty

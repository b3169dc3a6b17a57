WITH categories AS (
    SELECT unnest(['payer', 'procedure', 'specialty', 'reason']) AS encoder_name,
           unnest([payer_id, procedure_code, procedure_specialty,
                   if(status = 'denied', coalesce(denial_reason_code, 'UNKNOWN'), NULL)]) AS category
    FROM {training_examples}
)
SELECT encoder_name, category, (rank() OVER (PARTITION BY encoder_name ORDER BY category) - 1)::INT AS encoded,
       count(*) AS row_count
FROM categories
WHERE category IS NOT NULL
GROUP BY encoder_name, category

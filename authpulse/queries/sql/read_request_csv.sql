SELECT f[1] AS request_id, f[2] AS patient_id, f[3] AS provider_npi, f[4] AS payer_id, f[5] AS procedure_code,
       f[6]::TIMESTAMP AS submitted_at, f[7]::TIMESTAMP AS decided_at, f[8] AS status, f[9]::BOOLEAN AS is_urgent,
       f[10] AS denial_reason_code, f[11] AS denial_reason_text, f[12]::DOUBLE AS elapsed_hours,
       f[13]::DOUBLE::INT AS sla_limit_hours, f[14]::BOOLEAN AS sla_breach_flag, f[15]::BOOLEAN AS approaching_breach,
       f[16]::DOUBLE AS days_pending, f[17]::DOUBLE AS auto_approve_score, f[18]::TIMESTAMP AS created_at
FROM {split_csv_lines}
WHERE is_data AND problem IS NULL

WITH history AS (
    SELECT payer_id, procedure_code, denial_reason_code AS top_reason
    FROM {stage_requests}
    WHERE status = 'denied' AND denial_reason_code IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY payer_id, procedure_code ORDER BY -count(*), denial_reason_code) = 1
),
triggered AS (
    SELECT form_id, top_reason,
           concat_ws(',', if(high_denial, 'prior_records', NULL),
                     CASE top_reason WHEN 'MEDICAL_NECESSITY' THEN 'physician_letter'
                          WHEN 'STEP_THERAPY' THEN 'treatment_history' WHEN 'MISSING_DOCS' THEN 'labs_and_imaging' END,
                     if(avg_response_hrs > 72, 'monitor_deadline', NULL),
                     if(is_urgent, 'state_urgency', NULL)) AS joined,
           string_split(if(joined = '', 'proceed', joined), ',') AS actions
    FROM request_forms
    LEFT JOIN history USING (payer_id, procedure_code)
    LEFT JOIN payers USING (payer_id)
    LEFT JOIN procedure_codes USING (procedure_code)
)
SELECT form_id, generate_subscripts(actions, 1)::INT AS action_no, unnest(actions) AS action_code, top_reason
FROM triggered

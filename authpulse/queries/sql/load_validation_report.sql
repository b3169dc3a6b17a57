SELECT count(*) AS total_requests, count(DISTINCT payer_id) AS distinct_payers,
       count(DISTINCT procedure_code) AS distinct_procedure_codes,
       count(*) FILTER (sla_breach_flag) AS sla_breaches, count(*) FILTER (approaching_breach) AS approaching_sla
FROM pa_requests

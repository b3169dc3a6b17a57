WITH sides AS (
    SELECT status, unnest(['procedure', 'provider']) AS specialty_of,
           unnest([procedure_specialty, provider_specialty]) AS specialty
    FROM {request_fact}
)
SELECT specialty_of, specialty, count(*) AS total_requests, count(*) FILTER (status = 'denied') AS total_denied,
       round((100 * total_denied / total_requests)::DECIMAL(38, 9), 2)::DOUBLE AS denial_rate_pct
FROM sides
GROUP BY specialty_of, specialty

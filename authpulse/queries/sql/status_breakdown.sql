SELECT status, count(*) AS cnt,
       round((100 * cnt / (SELECT count(*) FROM pa_requests))::DECIMAL(38, 9), 1)::DOUBLE AS pct
FROM pa_requests
GROUP BY status

WITH spans AS (
    SELECT *, if(status = 'pending', TIMESTAMP '9999-01-01', decided_at) AS open_until
    FROM {stage_requests}
    WHERE status IS NOT NULL
)
SELECT payer_id, midnight::DATE AS backlog_date, count(*) AS open_requests,
       count(*) FILTER (epoch(midnight - submitted_at) >= 3600 * if(is_urgent, 24, 72)) AS overdue_requests,
       sum(epoch(midnight - submitted_at)) / count(*) / 3600 AS mean_age_hours
FROM generate_series(TIMESTAMP '2024-09-02', TIMESTAMP '2025-03-01', INTERVAL 1 DAY) AS days(midnight)
JOIN spans ON submitted_at <= midnight AND open_until > midnight
GROUP BY 1, 2

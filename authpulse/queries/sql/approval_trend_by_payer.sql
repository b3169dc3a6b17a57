WITH periods AS (
    SELECT *, unnest(['month', 'week']) AS grain, unnest([submission_month, submission_week]) AS period_start
    FROM {request_fact}
    WHERE status <> 'pending'
)
SELECT grain, payer_id, period_start, payer_name, count(*) AS total_decided,
       count(*) FILTER (status = 'approved') AS total_approved,
       round((100 * total_approved / total_decided)::DECIMAL(38, 9), 2)::DOUBLE AS approval_rate_pct
FROM periods
GROUP BY 1, 2, 3, 4

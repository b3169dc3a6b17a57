WITH loads AS (
    SELECT DISTINCT date_trunc('week', submitted_at)::DATE AS week, date_trunc('month', created_at)
    FROM {stage_requests}
    WHERE status <> 'pending'
)
SELECT *, (SELECT count(*) FROM loads WHERE week IS NOT DISTINCT FROM submission_week) AS loads_touching
FROM {weekly_compliance}

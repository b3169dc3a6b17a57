WITH limits AS (
    SELECT *, unnest(['current', 'tight', 'loose']) AS policy_name,
           unnest(if(is_urgent, [24, 12, 72], [72, 48, 168])) AS limit_hours
    FROM {stage_requests}
)
SELECT policy_name, payer_id, count(elapsed_hours) FILTER (status <> 'pending') AS timed_decisions,
       count(*) FILTER (status <> 'pending' AND elapsed_hours > limit_hours) AS breaches,
       100 * breaches / nullif(timed_decisions, 0) AS breach_rate_pct,
       count(*) FILTER (status = 'pending' AND days_pending >= limit_hours) AS pending_overdue
FROM limits
GROUP BY policy_name, payer_id

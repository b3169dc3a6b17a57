WITH denials AS (
    SELECT request_id, payer_id, decided_at AS denied_at FROM {stage_requests} WHERE status = 'denied'
    UNION ALL
    SELECT request_id, payer_id, changed_at FROM {addressed_messages} WHERE status = 'denied'
),
firsts AS (
    SELECT * FROM denials
    WHERE request_id IS NOT NULL AND denied_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY denied_at, payer_id NULLS LAST) = 1
),
waits AS (
    SELECT firsts.payer_id, if(latest.status = 'approved', epoch(changed_at - denied_at) / 3600, NULL) AS hours
    FROM firsts LEFT JOIN {latest_messages} latest USING (request_id)
)
SELECT payer_id, count(*) AS denied_requests, count(*) FILTER (hours = 0) AS corrected,
       count(*) FILTER (hours > 0) AS overturned, overturned * 100 / denied_requests AS overturn_rate_pct,
       median(hours) FILTER (hours > 0) AS median_hours_to_overturn
FROM waits
GROUP BY payer_id

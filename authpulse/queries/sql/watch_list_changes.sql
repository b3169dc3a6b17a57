WITH seen AS (
    SELECT *, unnest([TIMESTAMP '2025-03-20 08:00:00', TIMESTAMP '2025-03-21 08:00:00']) AS as_of
    FROM {addressed_messages}
),
labels AS (
    SELECT request_id, as_of, if(is_urgent, 24, 72) - epoch(as_of - submitted_at) / 3600 AS hours_left,
           CASE WHEN status IS DISTINCT FROM 'pending' THEN 'Closed' WHEN hours_left <= 0 THEN 'Breached'
                WHEN hours_left <= 12 THEN 'At Risk' ELSE 'On Track' END AS label
    FROM seen
    WHERE received_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY request_id, as_of ORDER BY changed_at DESC, update_id DESC) = 1
),
compared AS (
    SELECT request_id, coalesce(max(label) FILTER (day(as_of) = 20), 'Unknown') AS status_before,
           max(label) FILTER (day(as_of) = 21) AS status_after,
           status_before IN ('At Risk', 'Breached') AS was_listed, status_after IN ('At Risk', 'Breached') AS is_listed
    FROM labels GROUP BY request_id
)
SELECT request_id, status_before, status_after,
       if(NOT was_listed, 'entered', if(is_listed, 'moved', 'left')) AS change_type
FROM compared
WHERE status_before <> status_after AND (was_listed OR is_listed)

WITH marked AS (
    SELECT *, lag((status, is_urgent, denial_reason_code)) OVER by_time
              IS DISTINCT FROM (status, is_urgent, denial_reason_code) AS starts
    FROM {addressed_messages}
    WINDOW by_time AS (PARTITION BY request_id ORDER BY changed_at, update_id)
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY request_id ORDER BY changed_at, update_id))::INT AS version_no
    FROM marked
)
SELECT request_id, version_no, status, is_urgent, denial_reason_code, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY request_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS message_count
FROM numbered
GROUP BY 1, 2, 3, 4, 5

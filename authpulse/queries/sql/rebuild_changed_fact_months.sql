WITH merged AS {merge_request_updates},
both_sides AS (
    SELECT submitted_at, true AS is_before, NULL AS status,
           request_id IN (SELECT request_id FROM merged WHERE merge_action = 'updated') AS changed
    FROM pa_requests
    UNION ALL
    SELECT submitted_at, false, lower(trim(status, {unicode_spaces})), merge_action <> 'kept' FROM merged
)
SELECT date_trunc('month', submitted_at)::DATE AS submission_month, count(*) FILTER (is_before) AS rows_before,
       count(*) FILTER (NOT is_before) AS rows_after, count(*) FILTER (status = 'pending') AS pending_after,
       count(*) FILTER (status = 'denied') AS denied_after, count(*) FILTER (changed) > 0 AS rewritten
FROM both_sides
GROUP BY 1

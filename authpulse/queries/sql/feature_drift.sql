WITH both_sides AS (
    SELECT payer_id, procedure_code, is_urgent, submitted_at, false AS is_form
    FROM {stage_requests} WHERE status <> 'pending'
    UNION ALL SELECT payer_id, procedure_code, is_urgent, submitted_at, true FROM request_forms
),
features AS (
    SELECT unnest(['payer_id', 'procedure_code', 'is_urgent', 'hour_of_day', 'day_of_week']) AS feature_name,
           unnest(range(5)) AS place
),
cells AS (
    SELECT is_form, unnest(range(5)) AS place,
           unnest([payer_id, procedure_code, is_urgent::VARCHAR,
                   hour(submitted_at)::VARCHAR, dayname(submitted_at)]) AS v
    FROM both_sides
),
tallies AS (
    SELECT place, count(*) FILTER (is_form) AS new_rows, count(*) FILTER (NOT is_form) AS past_rows
    FROM cells GROUP BY place, v
),
shares AS (
    SELECT *, (new_rows + 0.5) / sum(new_rows + 0.5) OVER (PARTITION BY place) AS new_share,
           (past_rows + 0.5) / sum(past_rows + 0.5) OVER (PARTITION BY place) AS past_share
    FROM tallies
)
SELECT feature_name, count(new_rows) AS distinct_values, sum(if(past_rows = 0, new_rows, 0))::BIGINT AS unseen_forms,
       coalesce(sum((new_share - past_share) * ln(new_share / past_share)), 0) AS stability_index
FROM features LEFT JOIN shares USING (place)
GROUP BY feature_name

WITH weeks AS (
    SELECT payer_id, submission_week, total_decided,
           unnest(['denial', 'breach']) AS measure_name, unnest([denials, breaches]) AS hits
    FROM {payer_weeks}
    WHERE payer_id IS NOT NULL
)
SELECT w.payer_id, w.submission_week, w.measure_name, w.total_decided, w.hits / w.total_decided AS week_rate,
       sum(p.hits) / sum(p.total_decided) AS baseline_rate,
       baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / w.total_decided) AS upper_limit,
       coalesce(week_rate - upper_limit > 1e-9, false) AS shifted
FROM weeks AS w
LEFT JOIN weeks AS p ON p.payer_id = w.payer_id AND p.measure_name = w.measure_name
                    AND w.submission_week - p.submission_week BETWEEN 7 AND 56
GROUP BY 1, 2, 3, 4, w.hits

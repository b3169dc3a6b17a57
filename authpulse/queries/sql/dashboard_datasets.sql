WITH selections AS (
    SELECT NULL AS payer_filter UNION SELECT payer_id FROM payers SEMI JOIN pa_requests USING (payer_id)
),
selected AS (SELECT * FROM selections JOIN {request_fact} ON payer_filter IS NULL OR payer_filter = payer_id),
points(payer_filter, chart, category, series, amount) AS (
    SELECT payer_filter, 'hours', payer_id, NULL, avg(elapsed_hours) FILTER (status <> 'pending')
    FROM selected GROUP BY ALL
    UNION ALL SELECT payer_filter, 'breaches', payer_id, NULL,
                     100 * count(*) FILTER (sla_breach_flag) / nullif(count(*) FILTER (status <> 'pending'), 0)
    FROM selected GROUP BY ALL
    UNION ALL SELECT payer_filter, 'reasons', payer_id, denial_reason_code, count(*)
    FROM selected WHERE status = 'denied' GROUP BY ALL
    UNION ALL SELECT payer_filter, 'procedures', procedure_code, NULL, avg(if(status = 'denied', 100, 0))
    FROM selected GROUP BY ALL
    UNION ALL SELECT payer_filter, 'specialties', procedure_specialty, NULL, avg(if(status = 'denied', 100, 0))
    FROM selected GROUP BY ALL
    UNION ALL SELECT payer_filter, 'pending', urgency_type, NULL, count(*)
    FROM selected WHERE status = 'pending' GROUP BY ALL
    UNION ALL SELECT payer_filter, 'approvals', submission_month::VARCHAR, payer_id,
                     avg(if(status = 'approved', 100, 0))
    FROM selected WHERE status <> 'pending' GROUP BY ALL
    UNION ALL SELECT payer_filter, 'compliance', submission_week::VARCHAR, NULL, avg(if(NOT sla_breach_flag, 100, 0))
    FROM selected WHERE status <> 'pending' GROUP BY ALL
),
kpis AS (
    SELECT selections.payer_filter,
           [count(sla_status), avg(elapsed_hours),
            100 * count(*) FILTER (status = 'denied') / nullif(count(sla_status), 0),
            count(*) FILTER (sla_breach_flag)] AS amounts
    FROM selections LEFT JOIN selected ON selections.payer_filter IS NOT DISTINCT FROM selected.payer_filter
    GROUP BY 1
)
SELECT payer_filter, chart, category, series, round(amount::DECIMAL(38, 9), 2)::DOUBLE AS chart_value FROM points
UNION ALL
SELECT payer_filter, 'kpis', unnest(['total_requests', 'avg_approval_hrs', 'denial_rate_pct', 'total_breaches']), NULL,
       round(unnest(amounts)::DECIMAL(38, 9), 1)::DOUBLE
FROM kpis

WITH weeks AS {payer_weeks}
SELECT w.payer_id, w.submission_week, w.total_decided, w.within_sla,
       100 * w.within_sla / w.total_decided AS compliance_pct,
       max(100 * p.within_sla / p.total_decided) FILTER (p.submission_week = w.submission_week - 7)
           AS previous_week_pct,
       100 * sum(p.within_sla) / sum(p.total_decided) AS trailing_4_week_pct
FROM weeks AS w
JOIN weeks AS p ON p.payer_id IS NOT DISTINCT FROM w.payer_id AND w.submission_week - p.submission_week BETWEEN 0 AND 21
GROUP BY 1, 2, 3, 4

SELECT payer_id, payer_name, total_requests, avg_approval_hrs, denial_rate_pct, sla_breach_rate_pct, total_sla_breaches,
       requests_approaching_breach, coalesce(avg_approval_hrs, 0) > 72 AS over_limit,
       least(coalesce(avg_approval_hrs, 0) / 150, 1) AS bar_share
FROM {payer_summary}

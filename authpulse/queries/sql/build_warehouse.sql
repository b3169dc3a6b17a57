WITH marts(mart_name, row_count, column_count, requests, denied, breaches) AS (
    SELECT 'fct_pa_requests', count(*), 34, count(*), count(*) FILTER (status = 'denied'),
           count(*) FILTER (sla_breach_flag)
    FROM {request_fact}
    UNION ALL SELECT 'dim_payer_summary', count(*), 15, sum(total_requests), sum(total_denied), sum(total_sla_breaches)
    FROM {payer_summary}
    UNION ALL SELECT 'dim_procedure_summary', count(*), 10, sum(total_requests), sum(total_denied),
                     sum(total_sla_breaches)
    FROM {procedure_summary}
    UNION ALL SELECT 'mart_sla_watch', count(*), 17, count(*), 0, count(*) FILTER (sla_status = 'Breached')
    FROM {sla_watch}
    UNION ALL SELECT 'mart_weekly_compliance', count(*), 8, sum(total_decided), sum(total_denied), sum(breached_sla)
    FROM {weekly_compliance}
)
SELECT mart_name, row_count, column_count, coalesce(requests, 0)::BIGINT AS requests,
       coalesce(denied, 0)::BIGINT AS denied, coalesce(breaches, 0)::BIGINT AS breaches
FROM marts

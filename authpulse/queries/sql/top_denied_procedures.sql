SELECT (row_number() OVER (ORDER BY denial_rate_pct DESC, procedure_code NULLS LAST))::INT AS denial_rank,
       procedure_code, procedure_description, procedure_specialty, high_denial_flag, total_requests, denial_rate_pct,
       top_denial_reason, avg_approval_hrs
FROM {procedure_summary}
QUALIFY denial_rank <= 15

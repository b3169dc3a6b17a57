WITH banded AS (
    SELECT *, 1 + (auto_approve_score < 0.70)::INT + (auto_approve_score < 0.47)::INT AS band
    FROM {request_fact}
    WHERE status = 'pending' AND auto_approve_score IS NOT NULL
)
-- The lists hold each band's code and wording, best band first.
SELECT request_id, auto_approve_score, trunc(auto_approve_score * 100)::INT AS approval_pct,
       trunc((1 - auto_approve_score) * 100)::INT AS denial_pct,
       ['likely_approval', 'borderline', 'high_denial_risk'][band] AS verdict,
       printf(['High likelihood of approval. This request meets typical %s criteria for %s.',
               'Borderline case. %s may request additional documentation before approving %s.',
               'High denial risk. %s frequently denies %s without step therapy or additional criteria.'][band],
              payer_name, procedure_description) AS verdict_message,
       ['Submit now — documentation looks strong.',
        'Consider strengthening clinical notes before submitting.',
        'Review denial reasons below before submitting.'][band] AS recommendation
FROM banded

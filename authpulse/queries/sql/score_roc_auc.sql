-- The rank-sum form of the area under the curve, with tied scores sharing their mean rank.
WITH outcomes AS {scored_outcomes},
grouped AS (
    SELECT 'payer' AS group_level, * FROM outcomes
    UNION ALL SELECT 'all', NULL, score, approved FROM outcomes
    UNION ALL SELECT 'all', NULL, NULL, NULL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY group_level, payer_id ORDER BY score NULLS LAST)
              + (count(*) OVER (PARTITION BY group_level, payer_id, score) - 1) / 2 AS mean_rank
    FROM grouped
)
SELECT group_level, payer_id, count(*) FILTER (approved) AS positives, count(*) FILTER (NOT approved) AS negatives,
       (sum(mean_rank) FILTER (approved) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY group_level, payer_id

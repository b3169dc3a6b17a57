SELECT k::INT AS threshold_pct,
       count(*) FILTER (score >= k / 100 AND approved) AS true_positives,
       count(*) FILTER (score >= k / 100 AND NOT approved) AS false_positives,
       count(*) FILTER (score < k / 100 AND approved) AS false_negatives,
       count(*) FILTER (score < k / 100 AND NOT approved) AS true_negatives,
       (true_positives + false_positives) / nullif(count(score), 0) AS pass_rate,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_score,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_score
FROM (SELECT *, unnest(range(101)) AS k
      FROM (SELECT score, approved FROM {scored_outcomes} UNION ALL SELECT NULL, NULL))
GROUP BY k

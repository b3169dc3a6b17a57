WITH outcomes AS {scored_outcomes},
classes AS (
    SELECT row_label,
           (SELECT coalesce(avg((approved = class)::INT), 0) FROM outcomes WHERE (score >= 0.47) = class)
               AS precision_score,
           (SELECT coalesce(avg(((score >= 0.47) = class)::INT), 0) FROM outcomes WHERE approved = class)
               AS recall_score,
           (SELECT count(*) FROM outcomes WHERE approved = class) AS support
    FROM (VALUES ('Denied', false), ('Approved', true)) AS labels(row_label, class)
),
figures AS (
    SELECT row_label, precision_score, recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           support
    FROM classes
),
overall AS (SELECT coalesce(avg((approved = (score >= 0.47))::INT), 0) AS accuracy, count(*) AS support FROM outcomes)
SELECT * FROM figures
UNION ALL SELECT 'accuracy', accuracy, accuracy, accuracy, support FROM overall
UNION ALL SELECT 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM figures
UNION ALL SELECT 'weighted avg', sum(COLUMNS('_score') * support) / greatest(sum(support), 1), sum(support)::BIGINT
FROM figures

WITH targets AS (
    SELECT target, count(*) AS usable_rows, usable_rows - round(usable_rows / 5)::BIGINT AS train_rows
    FROM {training_examples}
    GROUP BY target
)
SELECT target, usable_rows,
       round((100 * usable_rows / sum(usable_rows) OVER ())::DECIMAL(38, 9), 1)::DOUBLE AS share_pct,
       train_rows, sum(train_rows) OVER () / (count(*) OVER () * train_rows) AS class_weight
FROM targets

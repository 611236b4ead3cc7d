WITH classes AS (
    SELECT model, class::VARCHAR AS entry,
        coalesce(avg(correct) FILTER (y_pred = class), 0) AS precision,
        coalesce(avg(correct) FILTER (y_true = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (y_true = class) AS support
    FROM (SELECT *, (y_true = y_pred)::INT AS correct, unnest([0, 1]) AS class FROM test_predictions)
    GROUP BY model, class
)
SELECT * FROM classes
UNION ALL
SELECT model, 'accuracy', NULL, NULL, avg((y_true = y_pred)::INT), count(*) FROM test_predictions GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', wavg(precision, support), wavg(recall, support), wavg(f1, support), sum(support)::BIGINT
FROM classes
GROUP BY model

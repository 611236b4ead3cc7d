SELECT model, scored_rows AS test_rows, auc, ap, f1_threshold, accuracy, f1,
    threshold AS recall_threshold, precision AS precision_at_target, recall AS recall_at_target,
    row_number() OVER (ORDER BY round(auc, 9) DESC NULLS LAST, model)::INT AS auc_rank
FROM roc_auc
JOIN average_precision USING (model, split)
JOIN recall_target_threshold USING (model)
JOIN (SELECT model, f1 FROM classification_report WHERE entry = '1') USING (model)
JOIN (
    SELECT model, threshold AS f1_threshold, avg((y_true = y_pred)::INT) AS accuracy FROM test_predictions GROUP BY ALL
) USING (model)
WHERE split = 'test' AND mode = 'max'

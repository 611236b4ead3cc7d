SELECT model, id, y_true, score, coalesce(best.threshold, 0.5) AS threshold,
    (score >= coalesce(best.threshold, 0.5))::INT AS y_pred
FROM usable_scores LEFT JOIN best_f1_threshold AS best USING (model)
WHERE split = 'test'

SELECT * FROM model_scores WHERE y_true IN (0, 1) AND NOT isnan(score)

SELECT *, 2 * tp / greatest(1, 2 * tp + fp + fn) AS f1
FROM (
    SELECT model, split, step, step / 20 AS threshold,
        count(*) FILTER (y_true = 1 AND score >= step / 20) AS tp,
        count(*) FILTER (y_true = 0 AND score >= step / 20) AS fp,
        count(*) FILTER (y_true = 1 AND score < step / 20) AS fn,
        count(*) FILTER (y_true = 0 AND score < step / 20) AS tn
    FROM (SELECT *, unnest(range(1, 20))::INT AS step FROM usable_scores)
    GROUP BY model, split, step
)

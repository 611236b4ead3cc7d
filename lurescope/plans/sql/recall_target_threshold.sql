WITH chosen AS (
    SELECT model, unnest(['max', 'first']) AS mode,
        unnest([coalesce(max(qualifying), 0.5), coalesce(min(qualifying), 0.5)]) AS threshold
    FROM (
        SELECT model, CASE WHEN split = 'val' AND tp > 0 AND 100 * tp >= 95 * positives THEN score END AS qualifying
        FROM threshold_sweep
    )
    GROUP BY model
)
SELECT model, mode, threshold, count(*) FILTER (score >= threshold) AS flagged,
    coalesce(avg(y_true) FILTER (score >= threshold), 0) AS precision,
    coalesce(avg((score >= threshold)::INT) FILTER (y_true = 1), 0) AS recall
FROM chosen LEFT JOIN (SELECT * FROM usable_scores WHERE split = 'test') USING (model)
GROUP BY model, mode, threshold

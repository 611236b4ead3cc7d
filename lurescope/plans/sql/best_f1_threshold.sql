SELECT model, threshold, f1, tp, fp, fn
FROM stream_threshold_counts
WHERE split = 'val'
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) = 1

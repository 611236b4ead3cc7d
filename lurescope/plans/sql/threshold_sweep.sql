SELECT *, sum(new_tp) OVER so_far::BIGINT AS tp, sum(new_fp) OVER so_far::BIGINT AS fp,
    sum(new_tp) OVER whole::BIGINT AS positives, sum(new_fp) OVER whole::BIGINT AS negatives
FROM (SELECT model, split, score, sum(y_true) AS new_tp, sum(1 - y_true) AS new_fp FROM usable_scores GROUP BY ALL)
WINDOW whole AS (PARTITION BY model, split), so_far AS (PARTITION BY model, split ORDER BY score DESC)

SELECT model, split, positives, negatives,
    sum(new_tp * (negatives - fp + new_fp / 2)) / nullif(positives * negatives, 0) AS auc
FROM threshold_sweep
GROUP BY model, split, positives, negatives

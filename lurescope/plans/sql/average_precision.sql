SELECT model, split, positives + negatives AS scored_rows, positives,
    sum(new_tp * tp / (tp + fp)) / nullif(positives, 0) AS ap
FROM threshold_sweep
GROUP BY model, split, positives, negatives

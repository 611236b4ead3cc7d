SELECT model, coalesce(nullif(domain, ''), '__NA__') AS group_key, count(*) AS cases,
    count(*) FILTER (y_true < y_pred) AS false_positives, count(*) FILTER (y_true > y_pred) AS false_negatives,
    sum(abs(y_true - y_pred)) / sum(sum(abs(y_true - y_pred))) OVER (PARTITION BY model) AS error_share
FROM test_predictions LEFT JOIN collected_pages USING (id)
GROUP BY 1, 2
HAVING bool_or(y_true <> y_pred)

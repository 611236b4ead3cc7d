SELECT id, given.label,
    CASE
        WHEN label_status IS NULL THEN 'no_page'
        WHEN coalesce(given.label, -1) NOT IN (0, 1) THEN 'invalid'
        WHEN label_status = 'conflict' THEN 'conflict'
    END AS reason,
    count(*) AS copies
FROM page_labels AS given LEFT JOIN training_labels USING (id)
WHERE reason IS NOT NULL
GROUP BY ALL

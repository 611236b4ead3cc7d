SELECT id, CASE WHEN lowest = highest THEN lowest END AS label,
    CASE
        WHEN label_rows IS NULL THEN 'missing'
        WHEN lowest IS NULL THEN 'invalid'
        WHEN lowest < highest THEN 'conflict'
        ELSE 'ok'
    END AS label_status,
    coalesce(label_rows, 0) AS label_rows
FROM collected_pages
LEFT JOIN (
    SELECT id, count(*) AS label_rows,
        min(label) FILTER (label IN (0, 1)) AS lowest, max(label) FILTER (label IN (0, 1)) AS highest
    FROM page_labels
    GROUP BY id
) USING (id)

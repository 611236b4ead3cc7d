WITH labelled AS (
    SELECT id, label, coalesce(nullif(domain, ''), '__NA__') AS group_key
    FROM training_labels JOIN collected_pages USING (id)
    WHERE label_status = 'ok'
), first_cut AS (
    SELECT group_key,
        row_number() OVER (ORDER BY md5('42|' || group_key), group_key) <= count(*) OVER () * 7 // 10 AS in_train
    FROM (SELECT DISTINCT group_key FROM labelled)
), second_cut AS (
    SELECT group_key,
        row_number() OVER (ORDER BY md5('43|' || group_key), group_key) <= count(*) OVER () // 2 AS in_val
    FROM first_cut
    WHERE NOT in_train
)
SELECT id, label, group_key, CASE WHEN in_val THEN 'val' WHEN NOT in_val THEN 'test' ELSE 'train' END AS split
FROM labelled LEFT JOIN second_cut USING (group_key)

SELECT run_id, coalesce(label, -1) AS label,
    CASE
        WHEN html_path <> '' THEN 'stored'
        WHEN coalesce(error, '') = '' THEN 'unknown'
        WHEN error LIKE 'precheck:%' THEN error[10:]
        ELSE split_part(error, ':', 1)
    END AS outcome,
    count(*) AS fetches, count(DISTINCT url) AS distinct_urls,
    coalesce(sum(attempts), 0)::BIGINT AS attempts, avg(text_len) AS avg_text_len
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY 1, 2, 3

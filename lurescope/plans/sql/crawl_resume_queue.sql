SELECT url, list_id, line_no, kind, count(run_id) AS failed_fetches, max(fetched_at) AS last_tried_at
FROM (
    SELECT * FROM list_entries
    WHERE regexp_matches(url, '^https?://', 'i')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY list_id, line_no) = 1
)
LEFT JOIN (SELECT DISTINCT * FROM fetch_log) USING (url)
GROUP BY url, list_id, line_no, kind
HAVING count(nullif(html_path, '')) = 0

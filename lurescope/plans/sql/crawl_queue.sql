SELECT list_id, list_index, url,
    CASE kind WHEN 'phish' THEN 1 WHEN 'benign' THEN 0 ELSE -1 END AS label,
    regexp_matches(url, '^https?://', 'i') AS is_http,
    list_index || '_' || regexp_replace(url[:140], '[^A-Za-z0-9_.-]', '_', 'g') AS sample_id
FROM (SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY line_no) AS list_index FROM list_entries)

SELECT run_id, url, label, nullif(html_path, '') AS html_path, nullif(domain, '') AS domain, is_https, status,
    text_len, fetched_at, list_index, nullif(error, '') AS error, attempts, precheck,
    count(*) AS copies, fetched_at::DATE AS fetch_date
FROM fetch_log
WHERE COLUMNS(['label', 'fetched_at', 'list_index', 'attempts', 'precheck']) IS NOT NULL
GROUP BY ALL

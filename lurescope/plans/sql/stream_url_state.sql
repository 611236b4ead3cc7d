SELECT url, min(fetched_at) OVER crawls AS first_fetched_at, fetched_at AS last_fetched_at, run_id AS last_run_id,
    coalesce(html_path, '') <> '' AS last_stored,
    max(fetched_at) FILTER (html_path <> '') OVER crawls AS last_stored_at
FROM fetch_log
WHERE fetched_at IS NOT NULL
WINDOW crawls AS (PARTITION BY url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, last_stored DESC, run_id DESC) = 1

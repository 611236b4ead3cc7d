SELECT coalesce(nullif(domain, ''), '__NA__') AS group_key,
    count(*) AS fetches, count(DISTINCT url) AS distinct_urls, count(page) AS stored,
    count(page) FILTER (label = 1) AS stored_phish, count(page) FILTER (label = 0) AS stored_benign,
    count(page) / greatest(1, sum(count(page)) OVER ()) AS stored_share,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT *, nullif(html_path, '') AS page FROM fetch_log)
GROUP BY 1

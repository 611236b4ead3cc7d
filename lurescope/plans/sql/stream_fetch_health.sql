SELECT date_trunc('hour', fetched_at) AS hour_start, coalesce(label, -1) AS label,
    count(*) AS fetches, count(page) AS stored,
    count(*) FILTER (page IS NULL AND precheck = 'fail') AS precheck_failed,
    count(*) FILTER (page IS NULL AND precheck IS DISTINCT FROM 'fail') AS other_failed
FROM (SELECT DISTINCT *, nullif(html_path, '') AS page FROM fetch_log)
WHERE fetched_at IS NOT NULL
GROUP BY 1, 2

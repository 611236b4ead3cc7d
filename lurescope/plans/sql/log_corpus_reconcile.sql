WITH logged AS (
    SELECT regexp_split_to_array(html_path, '[/\\]')[-2] AS id, count(*) AS log_rows, max(fetched_at) AS fetched_at
    FROM (SELECT DISTINCT * FROM fetch_log)
    WHERE id <> ''
    GROUP BY 1
)
SELECT id, 'page_missing' AS problem, log_rows, fetched_at FROM logged ANTI JOIN collected_pages USING (id)
UNION ALL
SELECT id, 'log_missing', 0, fetched_at FROM collected_pages ANTI JOIN logged USING (id)

SELECT probe_id, attempt AS attempts, html IS NOT NULL AS succeeded, started_at, status,
    CASE WHEN html IS NULL THEN error END AS error
FROM render_attempts
WHERE attempt IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY html IS NULL, if(html IS NULL, -attempt, attempt)) = 1

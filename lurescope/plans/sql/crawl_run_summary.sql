SELECT run_id, count(*) AS total_urls,
    count(*) FILTER (passed AND succeeded) AS stored,
    count(*) FILTER (NOT passed OR NOT succeeded) AS failed,
    count(*) FILTER (passed AND succeeded IS NULL) AS pending
FROM url_probes JOIN precheck_verdict USING (probe_id) LEFT JOIN final_attempt USING (probe_id)
GROUP BY run_id

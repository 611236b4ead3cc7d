SELECT probe_id,
    CASE
        WHEN NOT regexp_matches(url, '^https?://', 'i') THEN 'not_http'
        WHEN head_status >= 400 THEN 'head_' || head_status
        WHEN head_status IS NOT NULL THEN if(
            regexp_matches(lower(content_type), 'text/html|application/xhtml|text/plain'),
            'ok',
            concat('ctype_', lower(content_type)[:40])
        )
        WHEN get_status >= 400 THEN 'get_' || get_status
        WHEN get_status IS NOT NULL THEN 'ok_get'
        ELSE concat('precheck_', get_error)
    END AS verdict,
    verdict IN ('ok', 'ok_get') AS passed
FROM url_probes

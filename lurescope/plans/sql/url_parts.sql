SELECT probe_id, lower(part.scheme) AS scheme,
    lower(if(part.site LIKE '[%', split_part(part.site[2:], ']', 1), split_part(part.site, ':', 1))) AS host,
    regexp_replace(part.path, ';[^/]*$', '') AS path
FROM (
    SELECT probe_id, regexp_extract(
        regexp_replace(url, '[\t\r\n]', '', 'g'),
        '^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://(?:[^/?#]*@)?([^/?#]*))?([^?#]*)',
        ['scheme', 'site', 'path']
    ) AS part
    FROM url_probes
)

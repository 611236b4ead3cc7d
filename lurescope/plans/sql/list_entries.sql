SELECT list_id, line_no, kind, regexp_replace(line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS url
FROM url_lists
WHERE url <> ''

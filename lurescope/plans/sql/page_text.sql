SELECT id,
    CASE WHEN has_text THEN stripped[:100000] WHEN bool_or(has_text) OVER () THEN '' ELSE 'dummy' END AS text,
    length(stripped) > 100000 AS truncated
FROM (
    SELECT id, regexp_replace(coalesce(html, ''), '<[^<]+?>', ' ', 'g') AS stripped,
        regexp_matches(stripped[:100000], '[^\t-\r\x85\pZ]') AS has_text
    FROM collected_pages
)

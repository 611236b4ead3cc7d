WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS shingle
    FROM parts
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n_places
    FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS place
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, shingle) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_places, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN repeated USING (doc_id)

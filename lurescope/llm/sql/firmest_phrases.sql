WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(
            range(1, len(words) - size + 2),
            lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
        FROM pieces, range(1, 5) AS sizes(size))
    GROUP BY ALL HAVING f >= 30
), candidates AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE len(words) > 1
), nested AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 4) AS firsts(i), range(2, 5) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head,
        array_to_string(words[k + 1:], ' ') AS rest
    FROM candidates LEFT JOIN nested USING (lang, phrase), range(1, 4) AS places(k)
    WHERE k < len(words) AND 100 * coalesce(longer, 0) < 80 * a
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r,
        (2000000 * a::HUGEINT // (heads.f + rests.f))::BIGINT AS score
    FROM cuts
        JOIN counts AS heads ON heads.lang = cuts.lang AND heads.phrase = head
        JOIN counts AS rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000

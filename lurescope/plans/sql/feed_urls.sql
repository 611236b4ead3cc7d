WITH cells AS (
    SELECT *,
        CASE WHEN file_format = 'csv'
            THEN [
                if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
            ]
            ELSE [split_part(line, '#', 1)]
        END AS cells
    FROM feed_lines
), candidates AS (
    SELECT source_order, line_no, generate_subscripts(cells, 1)::INT AS cell_no, source,
        regexp_replace(unnest(cells), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS url
    FROM cells
)
SELECT * FROM candidates WHERE regexp_matches(url, '^https?://', 'i')

SELECT url, row_number() OVER (ORDER BY source_order, line_no, cell_no) AS position,
    source, source_order, line_no, cell_no, times_seen
FROM (
    SELECT *, count(*) OVER (PARTITION BY url) AS times_seen
    FROM feed_urls JOIN feed_filter_flags USING (url)
    WHERE kept
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY source_order, line_no, cell_no) = 1
)

SELECT DISTINCT probe_id, attempt,
    (html)
        .regexp_replace('(?is)<script.*?>.*?</script>', ' ', 'g')
        .regexp_replace('(?is)<style.*?>.*?</style>', ' ', 'g')
        .regexp_replace('<[^>]+>', ' ', 'g')
        .regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g')
        .trim()
        .length()::INT AS text_len
FROM render_attempts
WHERE html IS NOT NULL

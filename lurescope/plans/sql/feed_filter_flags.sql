SELECT DISTINCT url,
    regexp_matches(url, '^https?://\d{1,3}(\.\d{1,3}){3}(:\d+)?/', 'i') AS ip_host,
    regexp_extract(url, '^https?://[^/]+:(\d{2,5})(/|$)', 1, 'i') NOT IN ('', '80', '443') AS odd_port,
    regexp_matches(url, '\.(exe|scr|dll|bin|sh|bat|ps1|apk|msi|com|dat)(\?|$)', 'i') AS binary_ext,
    regexp_matches(url, '/(sshd|tftp|bin\.sh)(\?|$|/)', 'i') AS bad_path,
    NOT (ip_host OR odd_port OR binary_ext OR bad_path) AS kept
FROM feed_urls

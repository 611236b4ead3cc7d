SELECT id, url, domain, label FROM collected_pages JOIN page_labels USING (id) WHERE label IS NOT NULL

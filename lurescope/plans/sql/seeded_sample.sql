SELECT 'sample' AS role, id, row_number() OVER (ORDER BY md5('42|' || id), id)::INT AS position
FROM collected_pages
QUALIFY position <= 200
UNION ALL
SELECT 'background', id, row_number() OVER (ORDER BY md5('13|' || id), id)::INT AS position
FROM collected_pages
QUALIFY position <= 100

SELECT unnest([0, 1]) AS label, unnest([benign, phish]) AS pages,
    unnest([1, greatest(1, benign / greatest(1, phish))]) AS tree_weight,
    (benign + phish) / unnest([nullif(2 * benign, 0), nullif(2 * phish, 0)]) AS balanced_weight
FROM (
    SELECT count(*) FILTER (label = 0) AS benign, count(*) FILTER (label = 1) AS phish
    FROM domain_group_split
    WHERE split = 'train'
)

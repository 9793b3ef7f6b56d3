, gaps AS (
    SELECT DISTINCT product_id, brand_id, product_name,
           list_distinct(list_filter(string_split(lower(product_name), ' '), lambda w: w <> '')) AS words
    FROM impression_candidates i
    WHERE product_id IS NOT NULL AND brand_id IS NOT NULL AND product_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.id = i.product_id AND p.brand_id = i.brand_id)
),
listed AS (
    SELECT DISTINCT id AS catalog_id, brand_id, list_distinct(list_filter(string_split(lower(name), ' '), lambda w: w <> '')) AS words
    FROM product_catalog WHERE id IS NOT NULL AND name IS NOT NULL
),
compared AS (
    SELECT g.product_id, g.brand_id, g.product_name, l.catalog_id, len(list_intersect(g.words, l.words)) AS both_names,
           len(list_distinct(list_concat(g.words, l.words))) AS either_name
    FROM gaps g JOIN listed l ON g.brand_id = l.brand_id
)
SELECT product_id, brand_id, product_name, catalog_id, max(both_names / either_name) AS similarity
FROM compared WHERE both_names > 0 AND both_names / either_name >= 0.75
GROUP BY ALL

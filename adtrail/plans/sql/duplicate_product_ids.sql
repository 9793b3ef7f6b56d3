SELECT id AS product_id, count(*) AS occurrences FROM product_catalog WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1

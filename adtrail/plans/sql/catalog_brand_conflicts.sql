SELECT product_id, count(*) AS brands, list_sort(list(brand_id)) AS brand_ids
FROM (SELECT DISTINCT id AS product_id, brand_id FROM product_catalog WHERE id IS NOT NULL AND brand_id IS NOT NULL)
GROUP BY product_id HAVING count(*) > 1

SELECT id, brand_id, min(name) AS name FROM product_catalog p
WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_impressions i WHERE i.product_id = p.id AND i.brand_id = p.brand_id)
  AND NOT EXISTS (SELECT 1 FROM click_fields c WHERE c.product_id = p.id AND c.brand_id = p.brand_id)
GROUP BY id, brand_id

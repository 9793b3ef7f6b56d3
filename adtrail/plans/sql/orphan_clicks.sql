SELECT event_id, product_id, brand_id, event_created_at FROM click_fields c
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.id = c.product_id)

, typed AS (
  SELECT id, brand_id, CAST(trim(price, ' ') AS DOUBLE) AS price, CAST(trim(sale_price, ' ') AS DOUBLE) AS sale_price
  FROM product_catalog WHERE id IS NOT NULL AND brand_id IS NOT NULL
), shown AS (
  SELECT product_id, brand_id, product_price AS shown_price, count(*) AS impressions
  FROM product_impressions WHERE product_price IS NOT NULL GROUP BY 1, 2, 3
)
SELECT s.product_id, s.brand_id, s.shown_price,
       (SELECT min(t.price) FROM typed t WHERE t.id = s.product_id AND t.brand_id = s.brand_id) AS catalog_price,
       s.impressions
FROM shown s
WHERE EXISTS (SELECT 1 FROM typed t WHERE t.id = s.product_id AND t.brand_id = s.brand_id)
  AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.id = s.product_id AND t.brand_id = s.brand_id
                  AND (abs(s.shown_price - t.price) <= 0.005 OR abs(s.shown_price - t.sale_price) <= 0.005))

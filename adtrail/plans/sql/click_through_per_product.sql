SELECT f.product_id, f.brand_id, f.impressions, f.clicks,
       CASE WHEN f.impressions = 0 THEN NULL ELSE
         CAST(((20000 * f.clicks + f.impressions) // (2 * f.impressions)) / 100.0 AS DECIMAL(38, 2)) END AS ctr_percent,
       cp.cat_product_id IS NOT NULL AS in_catalog
FROM (SELECT product_id, brand_id, sum(i) AS impressions, sum(c) AS clicks FROM (
        SELECT product_id, brand_id, 1 AS i, 0 AS c FROM product_impressions
        UNION ALL SELECT product_id, brand_id, 0, 1 FROM click_fields)
      WHERE product_id IS NOT NULL AND brand_id IS NOT NULL GROUP BY 1, 2) f
LEFT JOIN catalog_pairs cp ON f.product_id = cp.cat_product_id AND f.brand_id = cp.cat_brand_id

SELECT brand_id, count(*) AS impressions,
       count(*) / (SELECT count(*) FROM product_impressions WHERE brand_id IS NOT NULL) AS share,
       avg(is_product_brand_in_dim) AS matched_share
FROM product_impressions WHERE brand_id IS NOT NULL GROUP BY brand_id

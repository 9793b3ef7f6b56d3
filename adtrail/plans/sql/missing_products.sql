SELECT DISTINCT product_id, product_name, brand_id FROM product_impressions WHERE is_product_brand_in_dim = 0

SELECT * FROM product_impressions WHERE is_product_brand_in_dim = 0

SELECT * FROM product_impressions

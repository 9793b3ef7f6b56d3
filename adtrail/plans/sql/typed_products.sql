SELECT id AS product_id, brand_id AS product_brand_id, sku AS product_sku, name AS product_name,
       product_url, image_url AS product_image_url,
       CAST(trim(price, ' ') AS DOUBLE) AS product_price, CAST(trim(sale_price, ' ') AS DOUBLE) AS product_sale_price,
       created_at AS product_created_at
FROM product_catalog

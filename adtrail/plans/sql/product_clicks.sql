SELECT * FROM product_clicks

SELECT event_id, brand_id, product_id, product_name, is_product_in_dim, event_created_at,
       (SELECT max(event_created_at) FROM product_clicks) AS latest_click_at
FROM product_clicks
WHERE event_created_at >= (SELECT max(event_created_at) FROM product_clicks) - INTERVAL 168 HOUR

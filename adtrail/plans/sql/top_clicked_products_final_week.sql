SELECT brand_id, product_id, product_name, is_product_in_dim, click_count FROM (
    SELECT *, row_number() OVER (PARTITION BY brand_id ORDER BY click_count DESC, product_id ASC NULLS LAST,
                                 product_name ASC NULLS LAST, is_product_in_dim ASC NULLS LAST) AS rn
    FROM (SELECT brand_id, product_id, product_name, is_product_in_dim, count(*) AS click_count
          FROM product_clicks
          WHERE event_created_at >= (SELECT max(event_created_at) FROM product_clicks) - INTERVAL 168 HOUR
          GROUP BY ALL))
WHERE rn <= 3

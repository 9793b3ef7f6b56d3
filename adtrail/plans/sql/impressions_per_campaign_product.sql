SELECT c.campaign_id, c.campaign_name, i.product_id, i.product_name, i.brand_id, i.is_product_brand_in_dim,
       count(i.product_id) AS total_impression_count
FROM current_campaigns c
LEFT JOIN product_impressions i
  ON i.brand_id = c.campaign_brand_id
 AND i.event_created_at >= c.campaign_valid_from AND i.event_created_at <= c.campaign_valid_to
GROUP BY ALL

SELECT c.campaign_id, CAST(i.event_created_at AS DATE) AS day, count(*) AS impressions,
       count(DISTINCT i.device_id) AS devices
FROM current_campaigns c
JOIN product_impressions i
  ON i.brand_id = c.campaign_brand_id
 AND i.event_created_at >= c.campaign_valid_from AND i.event_created_at <= c.campaign_valid_to
WHERE i.product_id IS NOT NULL
GROUP BY 1, 2

SELECT campaign_id, impressions_per_device, count(*) AS devices FROM (
  SELECT c.campaign_id, i.device_id, count(*) AS impressions_per_device
  FROM current_campaigns c
  JOIN product_impressions i
    ON i.brand_id = c.campaign_brand_id
   AND i.event_created_at >= c.campaign_valid_from AND i.event_created_at <= c.campaign_valid_to
  WHERE i.device_id IS NOT NULL AND i.product_id IS NOT NULL
  GROUP BY c.campaign_id, i.device_id)
GROUP BY campaign_id, impressions_per_device

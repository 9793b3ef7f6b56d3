SELECT ids.campaign_id, coalesce(r.devices, 0) AS devices, coalesce(r.impressions, 0) AS impressions
FROM (SELECT DISTINCT campaign_id FROM current_campaigns) ids
LEFT JOIN (
  SELECT c.campaign_id, count(DISTINCT i.device_id) AS devices, count(i.product_id) AS impressions
  FROM current_campaigns c
  JOIN product_impressions i
    ON i.brand_id = c.campaign_brand_id
   AND i.event_created_at >= c.campaign_valid_from AND i.event_created_at <= c.campaign_valid_to
  GROUP BY c.campaign_id) r ON r.campaign_id = ids.campaign_id

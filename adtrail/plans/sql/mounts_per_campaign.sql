SELECT ids.campaign_id, coalesce(m.mount_events, 0) AS mount_events
FROM (SELECT DISTINCT campaign_id FROM current_campaigns) ids
LEFT JOIN (
  SELECT c.campaign_id, count(DISTINCT mr.event_id) AS mount_events
  FROM current_campaigns c
  JOIN product_impressions i
    ON i.brand_id = c.campaign_brand_id
   AND i.event_created_at >= c.campaign_valid_from AND i.event_created_at <= c.campaign_valid_to
  JOIN mount_rows mr ON mr.page_view_id = i.page_view_id AND mr.image_id = i.image_id
  GROUP BY c.campaign_id) m ON m.campaign_id = ids.campaign_id

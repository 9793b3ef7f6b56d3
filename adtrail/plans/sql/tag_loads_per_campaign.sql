SELECT ids.campaign_id, coalesce(t.tag_loads, 0) AS tag_loads
FROM (SELECT DISTINCT campaign_id FROM current_campaigns) ids
LEFT JOIN (
  SELECT c.campaign_id, count(DISTINCT tl.event_id) AS tag_loads
  FROM current_campaigns c
  JOIN product_impressions i
    ON i.brand_id = c.campaign_brand_id
   AND i.event_created_at >= c.campaign_valid_from AND i.event_created_at <= c.campaign_valid_to
  JOIN tag_loads tl ON tl.page_view_id = i.page_view_id
  GROUP BY c.campaign_id) t ON t.campaign_id = ids.campaign_id

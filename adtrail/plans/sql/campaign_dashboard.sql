, att AS (
  SELECT c.campaign_id, f.*
  FROM current_campaigns c
  JOIN (SELECT event_created_at, brand_id, product_id, page_view_id, image_id, 'impression' AS kind FROM product_impressions
        UNION ALL SELECT event_created_at, brand_id, product_id, page_view_id, image_id, 'click' FROM product_clicks) f
    ON f.brand_id = c.campaign_brand_id
   AND f.event_created_at >= c.campaign_valid_from AND f.event_created_at <= c.campaign_valid_to
), per AS (
  SELECT ids.campaign_id,
    (SELECT count(DISTINCT tl.event_id) FROM att a JOIN tag_loads tl ON tl.page_view_id = a.page_view_id
      WHERE a.campaign_id = ids.campaign_id AND a.kind = 'impression') AS tag_loads,
    (SELECT count(DISTINCT mr.event_id) FROM att a JOIN mount_rows mr
       ON mr.page_view_id = a.page_view_id AND mr.image_id = a.image_id
      WHERE a.campaign_id = ids.campaign_id AND a.kind = 'impression') AS mount_events,
    (SELECT count(*) FROM att a WHERE a.campaign_id = ids.campaign_id AND a.kind = 'impression'
       AND a.product_id IS NOT NULL) AS impressions,
    (SELECT count(*) FROM att a WHERE a.campaign_id = ids.campaign_id AND a.kind = 'click') AS clicks
  FROM (SELECT DISTINCT campaign_id FROM current_campaigns) ids
)
SELECT campaign_id, tag_loads, mount_events, impressions, clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE
         CAST(((20000 * clicks + impressions) // (2 * impressions)) / 100.0 AS DECIMAL(38, 2)) END AS ctr_percent
FROM per

SELECT campaign_id, product_id, clicks, impressions,
       CASE WHEN impressions = 0 THEN NULL ELSE
         CAST(((20000 * clicks + impressions) // (2 * impressions)) / 100.0 AS DECIMAL(38, 2)) END AS ctr_percent
FROM (
  SELECT c.campaign_id, f.product_id, count(*) FILTER (WHERE f.kind = 'click') AS clicks,
         count(*) FILTER (WHERE f.kind = 'impression') AS impressions
  FROM current_campaigns c
  JOIN (SELECT event_created_at, brand_id, product_id, 'impression' AS kind FROM product_impressions
        UNION ALL SELECT event_created_at, brand_id, product_id, 'click' FROM product_clicks) f
    ON f.brand_id = c.campaign_brand_id
   AND f.event_created_at >= c.campaign_valid_from AND f.event_created_at <= c.campaign_valid_to
  WHERE f.product_id IS NOT NULL
  GROUP BY c.campaign_id, f.product_id)

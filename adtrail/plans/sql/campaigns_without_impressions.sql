SELECT c.campaign_id, c.campaign_name, c.campaign_brand_id AS brand_id, c.campaign_valid_from AS valid_from,
       c.campaign_valid_to AS valid_to
FROM current_campaigns c
WHERE NOT EXISTS (SELECT 1 FROM product_impressions i
                  WHERE i.brand_id = c.campaign_brand_id
                    AND i.event_created_at >= c.campaign_valid_from AND i.event_created_at <= c.campaign_valid_to)

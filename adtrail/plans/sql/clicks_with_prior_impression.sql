SELECT c.event_id, c.page_view_id, c.product_id, c.event_created_at,
       coalesce(EXISTS (SELECT 1 FROM product_impressions i WHERE i.page_view_id = c.page_view_id
                        AND i.product_id = c.product_id AND i.event_created_at <= c.event_created_at), false)
         AS has_prior_impression
FROM click_fields c

SELECT campaign_id, campaign_name, product_id, product_name, is_product_brand_in_dim, total_impression_count FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY total_impression_count DESC,
              product_id ASC NULLS LAST, product_name ASC NULLS LAST, brand_id ASC NULLS LAST,
              is_product_brand_in_dim ASC NULLS LAST, campaign_name ASC NULLS LAST) AS rn
    FROM (SELECT c.campaign_id, c.campaign_name, i.product_id, i.product_name, i.brand_id, i.is_product_brand_in_dim,
                 count(i.product_id) AS total_impression_count
          FROM current_campaigns c
          LEFT JOIN product_impressions i
            ON i.brand_id = c.campaign_brand_id
           AND i.event_created_at >= c.campaign_valid_from AND i.event_created_at <= c.campaign_valid_to
          GROUP BY ALL))
WHERE rn = 1

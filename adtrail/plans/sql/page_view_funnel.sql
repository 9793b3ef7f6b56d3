, pv AS (
  SELECT domain, page_view_id FROM bronze
  WHERE event_name IN ('TagLoaded', 'Mounts', 'ProductImpressions', 'ProductClick') AND page_view_id IS NOT NULL
  GROUP BY ALL
)
SELECT pv.domain, count(*) AS page_views,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tag_loads t WHERE t.page_view_id = pv.page_view_id
                                   AND t.domain IS NOT DISTINCT FROM pv.domain)) AS tagged,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM mount_rows m WHERE m.page_view_id = pv.page_view_id
                                   AND m.domain IS NOT DISTINCT FROM pv.domain)) AS mounted,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM product_impressions i WHERE i.page_view_id = pv.page_view_id
                                   AND i.domain IS NOT DISTINCT FROM pv.domain)) AS shown,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM click_fields c WHERE c.page_view_id = pv.page_view_id
                                   AND c.domain IS NOT DISTINCT FROM pv.domain)) AS clicked
FROM pv GROUP BY pv.domain

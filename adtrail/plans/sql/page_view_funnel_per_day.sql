, pv AS (
  SELECT domain, CAST(event_created_at AS DATE) AS day, page_view_id FROM bronze
  WHERE event_name IN ('TagLoaded', 'Mounts', 'ProductImpressions', 'ProductClick')
    AND page_view_id IS NOT NULL AND event_created_at IS NOT NULL
  GROUP BY ALL
), stages AS (
  SELECT 't' AS stage, domain, CAST(event_created_at AS DATE) AS day, page_view_id FROM tag_loads
  UNION SELECT 'm', domain, CAST(event_created_at AS DATE), page_view_id FROM mount_rows
  UNION SELECT 's', domain, CAST(event_created_at AS DATE), page_view_id FROM product_impressions
  UNION SELECT 'c', domain, CAST(event_created_at AS DATE), page_view_id FROM product_clicks
), funnel AS (
  SELECT pv.domain, pv.day, count(DISTINCT pv.page_view_id) AS page_views,
         count(*) FILTER (WHERE stage = 't') AS tagged, count(*) FILTER (WHERE stage = 'm') AS mounted,
         count(*) FILTER (WHERE stage = 's') AS shown, count(*) FILTER (WHERE stage = 'c') AS clicked
  FROM pv LEFT JOIN stages s
    ON s.page_view_id = pv.page_view_id AND s.day = pv.day AND s.domain IS NOT DISTINCT FROM pv.domain
  GROUP BY pv.domain, pv.day
)
SELECT *,
  CASE WHEN tagged > 0 THEN CAST(((20000 * mounted + tagged) // (2 * tagged)) / 100.0 AS DECIMAL(38, 2)) END AS mount_percent,
  CASE WHEN shown > 0 THEN CAST(((20000 * clicked + shown) // (2 * shown)) / 100.0 AS DECIMAL(38, 2)) END AS click_percent
FROM funnel

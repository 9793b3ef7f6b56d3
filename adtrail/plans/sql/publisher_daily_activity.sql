SELECT publisher_id, CAST(event_created_at AS DATE) AS day,
       count(*) FILTER (WHERE event_name = 'TagLoaded') AS tag_loads,
       count(*) FILTER (WHERE event_name = 'Mounts') AS mount_events,
       count(*) FILTER (WHERE event_name = 'ProductImpressions') AS impression_events,
       count(*) FILTER (WHERE event_name = 'ProductClick') AS click_events,
       count(DISTINCT device_id) AS devices
FROM bronze
WHERE event_name IN ('TagLoaded', 'Mounts', 'ProductImpressions', 'ProductClick')
  AND publisher_id IS NOT NULL AND event_created_at IS NOT NULL
GROUP BY 1, 2

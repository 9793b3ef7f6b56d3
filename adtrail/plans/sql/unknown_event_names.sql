SELECT event_name, count(*) AS rows FROM bronze
WHERE event_name IS NOT NULL AND event_name NOT IN ('TagLoaded', 'Mounts', 'ProductImpressions', 'ProductClick')
GROUP BY event_name

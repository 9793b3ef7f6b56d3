SELECT domain,
  count(*) FILTER (WHERE event_name = 'Mounts' AND coalesce(json_type(event_data_json, '$.mounts') = 'ARRAY'
                   AND json_array_length(event_data_json, '$.mounts') > 0, false) = false) AS empty_mount_events,
  count(*) FILTER (WHERE event_name = 'ProductImpressions' AND coalesce(json_type(event_data_json, '$.products') = 'ARRAY'
                   AND json_array_length(event_data_json, '$.products') > 0, false) = false) AS empty_impression_events
FROM bronze WHERE event_name IN ('Mounts', 'ProductImpressions')
GROUP BY domain
HAVING empty_mount_events > 0 OR empty_impression_events > 0

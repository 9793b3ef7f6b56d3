SELECT f.file_name, count(*) AS rows,
       count(*) FILTER (WHERE e.event_created_at < f.arrived_at - INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE e.event_created_at IS NULL) AS undated_rows,
       min(e.event_created_at) AS oldest_event,
       epoch_us(f.arrived_at - min(e.event_created_at)) / 3600000000.0 AS max_lateness_hours
FROM landing_files f JOIN landing_events e ON e.landing_file = f.file_name
GROUP BY f.file_name, f.arrived_at

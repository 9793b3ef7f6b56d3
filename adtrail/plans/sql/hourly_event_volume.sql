SELECT date_trunc('hour', event_created_at) AS hour, event_name, count(*) AS events,
       count(DISTINCT event_id) AS distinct_events
FROM bronze WHERE event_created_at IS NOT NULL
GROUP BY 1, 2

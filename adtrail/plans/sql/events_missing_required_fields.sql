SELECT source_file_name, event_id, event_created_at, event_name,
       concat_ws(',', CASE WHEN event_id IS NULL THEN 'event_id' END,
                      CASE WHEN event_created_at IS NULL THEN 'event_created_at' END,
                      CASE WHEN event_name IS NULL THEN 'event_name' END) AS missing
FROM bronze WHERE event_id IS NULL OR event_created_at IS NULL OR event_name IS NULL

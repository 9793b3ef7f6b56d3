SELECT event_created_at, event_name, event_id, publisher_id, domain, url, device_id, user_agent, page_view_id,
       event_data_json, context, source_file_name
FROM bronze

SELECT landing_file, event_created_at, event_name,
       CASE WHEN event_context IS NULL OR json_valid(ctx_json) THEN ctx_json END AS context_json,
       CASE WHEN event_data IS NULL OR json_valid(data_json) THEN data_json END AS data_json,
       ok AS parsed
FROM parsed
